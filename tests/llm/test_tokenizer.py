"""Tests that encoding in cached chunks produces the same token IDs as encoding the full text."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tapewatch.llm.queries import FILE_VOCABULARY, PACKING_VOCABULARY
from tapewatch.llm.tokenizer import TextEncoder

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85  ᠎  　﻿​",
    *("  ", " ", " ", "a", "Z", "é", "é", "́", "Σ", "İ", "ß", "字", "😀", "\x00"),
    *(
        ".",
        ",",
        "...",
        "!",
        "'",
        "'s",
        "'ll",
        "7",
        "3.5",
        "the",
        "<|endoftext|>",
        "@",
        "[",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)


def get_vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_encoding_matches_library(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == expected


@pytest.mark.parametrize("name", [FILE_VOCABULARY, PACKING_VOCABULARY])
def test_chunked_encoding_matches_full_text_under_cache_eviction(name):
    encoder = TextEncoder(get_vocabulary_path(name), end_id=1, memory=40)
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))

    @settings(max_examples=600, deadline=None, database=None, derandomize=True)
    @given(TEXTS)
    def check_encoding(texts):
        assert_encoding_matches_library(encoder, tokenizer, texts)

    check_encoding()


def test_falls_back_to_full_text_when_tokenizer_does_not_support_chunking(tmp_path):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(PACKING_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    assert_encoding_matches_library(
        TextEncoder(path, 1), tokenizer, ["one, two.", "", "three"]
    )
