"""Tests for Huffman coding and token file round trips."""

from collections import Counter
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from tapewatch.llm.arrays import lengths_to_offsets
from tapewatch.llm.huffman import CanonicalCode, compute_code_lengths
from tapewatch.llm.queries import FILE_VOCABULARY, load_encoder
from tapewatch.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents,
    records,
)
from tests.llm.test_tokenizer import get_vocabulary_path


@pytest.mark.parametrize("max_bits", [3, 4, 7])
@pytest.mark.parametrize("seed", range(5))
def test_code_lengths_are_optimal_within_max_bits(seed, max_bits):
    counts = np.sort(2 ** np.random.default_rng(seed).integers(0, 12, 8))[::-1]
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    min_cost = min(
        counts @ candidate
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    lengths = compute_code_lengths(counts, max_bits)
    assert (counts @ lengths, np.sum(0.5**lengths)) == (
        min_cost,
        1,
    ) and lengths.max() <= max_bits


def test_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="5 different ids"):
        compute_code_lengths(np.ones(5, int), 2)


def test_codewords_are_assigned_by_length_then_id():
    code = CanonicalCode(np.array([3, 1, 0, 3, 2], np.uint8))
    encoded = code.encode(np.array([1, 4, 0, 3, 4]), np.array([0, 4, 5]))
    assert list(encoded.payload) == [0b0_10_110_11, 0b1_0000000, 0b10_000000]
    assert (list(encoded.bounds), list(encoded.bit_offsets)) == (
        [0, 2, 3],
        [0, 1, 3, 6, 16],
    )


@pytest.mark.parametrize("max_bits", [6, 24])
def test_decoding_can_start_at_any_checkpoint(max_bits):
    rng = np.random.default_rng(max_bits)
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    ids = rng.integers(0, 40, 3_000)
    encoded = code.encode(ids, lengths_to_offsets([3_000]))
    starts = rng.integers(0, 2_950, 30)
    sizes = rng.integers(1, 50, 30)
    expected = np.concatenate(
        [ids[start : start + size] for start, size in zip(starts, sizes)]
    )
    assert code.lengths.max() == max_bits
    assert np.array_equal(
        code.decode(encoded.payload, encoded.bit_offsets[starts], sizes), expected
    )


def test_edge_case_documents_round_trip_in_order(spark, odd_documents, tmp_path):
    encoder = load_encoder(FILE_VOCABULARY)
    manifest_df = write_token_files(
        odd_documents, str(tmp_path), encoder, 9, 7, file_bytes=200
    )
    decoded = sorted(
        records(read_token_files(spark, str(tmp_path))), key=lambda row: row["start"]
    )

    tokenizer = Tokenizer.from_file(get_vocabulary_path(FILE_VOCABULARY))
    expected = [
        (n, *tokenizer.encode(t or "", add_special_tokens=False).ids, 1)
        for n, t, _ in EDGE_CASE_DOCUMENTS
    ]
    actual = [
        (row["doc_id"], *np.frombuffer(row["ids"], "<u4").tolist()) for row in decoded
    ]
    assert Counter(actual) == Counter(expected)
    doc_ids = [row["doc_id"] for row in decoded]
    assert doc_ids == sorted(doc_ids[:-3]) + [None] * 3
    assert [0, *accumulate(row["n_tokens"] for row in decoded[:-1])] == [
        row["start"] for row in decoded
    ]

    files = sorted((tmp_path / "files").iterdir())
    assert [path.name for path in files] == sorted(
        row["file_name"] for row in records(manifest_df)
    )
    assert [
        n for path in files for n in TokenFile(path.read_bytes()).doc_ids.tolist()
    ] == doc_ids
    largest_file = max(records(manifest_df), key=lambda row: row["n_tokens"])
    checkpoint_bytes = 8 * largest_file["n_tokens"] / 7
    assert (
        len(files) > 8
        and largest_file["bytes"] - checkpoint_bytes < largest_file["n_tokens"]
    )


def test_rerun_overwrites_corpus_and_corruption_is_detected(
    spark, no_documents, tmp_path
):
    encoder = load_encoder(FILE_VOCABULARY)
    write_token_files(
        make_documents_df(spark, make_documents(None)), str(tmp_path), encoder
    )
    expected_record = {"doc_id": 0, "start": 0, "n_tokens": 1, "ids": b"\1\0\0\0"}
    assert records(read_token_files(spark, str(tmp_path))) == [expected_record]
    # Simulate corruption by flipping one bit.
    content = bytearray(next((tmp_path / "files").iterdir()).read_bytes())
    content[-5] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        TokenFile(bytes(content))
    write_token_files(no_documents, str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
