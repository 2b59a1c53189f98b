"""Test harmonic packing: token preservation, piece counts per size class and padding overhead."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tapewatch.llm.packing import (
    MIXED_SIZE_CLASS,
    PackingRule,
    explode_pieces,
    pack_documents,
)
from tapewatch.llm.queries import PACKING_VOCABULARY, load_encoder
from tapewatch.sources.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents,
    generate_text,
    records,
)
from tests.llm.test_tokenizer import get_vocabulary_path
from tests.test_query_plans import count_shuffles


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(PACKING_VOCABULARY)


def test_packs_each_token_exactly_once_on_edge_cases(odd_documents, encoder):
    rule = PackingRule(capacity=120, classes=6, pad_id=99_999)
    packed_df = materialize(pack_documents(odd_documents, encoder, rule))
    sequences = records(packed_df)
    actual, checksums = Counter(), Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence["ids"], "<u4"), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            piece_tokens, offset = (
                ids[offset : offset + piece["length"]],
                offset + piece["length"],
            )
            doc_key = piece["doc_id"], piece["doc_tokens"]
            actual.update(
                (*doc_key, *indexed_token)
                for indexed_token in enumerate(piece_tokens.tolist(), piece["start"])
            )
            checksums[
                sequence["sequence_id"], piece["offset"], zlib.crc32(piece_tokens)
            ] += 1
        assert offset == sequence["n_tokens"] and set(ids[offset:]) <= {rule.pad_id}
        assert len(ids) == (offset if offset in (1, 2, 4, 8, 16, 32, 64) else 120)

    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(PACKING_VOCABULARY))
    expected = Counter()
    for doc_id, text, _ in EDGE_CASE_DOCUMENTS:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    piece_rows = records(
        explode_pieces(packed_df).select("sequence_id", "offset", "ids_crc32")
    )
    assert Counter(tuple(row.values()) for row in piece_rows) == checksums


def test_size_classes_have_fixed_piece_counts_and_low_padding(spark, encoder):
    rng = Random(0)
    documents_df = make_documents_df(
        spark,
        make_documents(*(generate_text(n, rng.randint(1, 1_500)) for n in range(400))),
    )
    by_class = defaultdict(list)
    for sequence in records(pack_documents(documents_df, encoder).drop("ids")):
        by_class[sequence["size_class"]].append(
            [piece["length"] for piece in sequence["pieces"]]
        )
    token_counts = [
        sum(lengths) for sequences in by_class.values() for lengths in sequences
    ]
    assert sum(token_counts) > 0.99 * 2048 * len(token_counts)
    assert (
        len(by_class.pop(MIXED_SIZE_CLASS)) < 0.15 * len(token_counts)
        and len(by_class) > 6
    )
    for size_class, sequences in by_class.items():
        piece_classes = {
            tuple(2048 // length for length in lengths) for lengths in sequences
        }
        assert piece_classes == {(size_class,) * size_class}


@pytest.mark.parametrize(
    ("length", "pieces"),
    [
        (1, [1]),
        (2048, [2048]),
        (2010, [2010]),
        (1500, [1024, 409, 67]),
        (4600, [2048, 2048, 504]),
    ],
)
def test_splits_document_only_when_capacity_or_max_waste_is_exceeded(length, pieces):
    assert list(PackingRule().piece_lengths(length)) == pieces
    assert len(list(PackingRule(max_waste=1).piece_lengths(length))) == -(
        -length // 2048
    )


def test_packing_has_no_shuffles_and_handles_empty_input(no_documents, encoder):
    pieces_df = explode_pieces(pack_documents(no_documents, encoder))
    assert count_shuffles(pieces_df) == 0 and pieces_df.isEmpty()
