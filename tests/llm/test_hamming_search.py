"""Test multi-index Hamming search against a brute-force reference."""

from random import Random

import numpy as np
import pytest

from tapewatch.llm.hamming_search import MultiIndex, find_nearest_codes, binarize_vector
from tests.builders import rows

CODES_SCHEMA = "id bigint, code binary"


def reference_search(corpus, queries, k):
    def hamming_distance(left, right):
        return (
            int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
        ).bit_count()

    for query_id, query in sorted(queries):
        nearest = sorted(
            (hamming_distance(query, code), row_id) for row_id, code in corpus
        )[:k]
        yield from (
            (query_id, rank, row_id, distance)
            for rank, (distance, row_id) in enumerate(nearest, 1)
        )


@pytest.mark.parametrize(("n_bytes", "k"), [(1, 3), (8, 10), (17, 1)])
def test_sharded_search_matches_brute_force_with_ties_and_skew(spark, n_bytes, k):
    rng = Random(n_bytes)
    frequent_code = rng.randbytes(n_bytes)
    corpus = [
        (n, frequent_code if n % 3 == 0 else rng.randbytes(n_bytes)) for n in range(900)
    ]
    queries = corpus[::50] + [(-1, bytes(n_bytes))]
    input_dfs = (
        spark.createDataFrame(data, CODES_SCHEMA) for data in (corpus, queries)
    )
    nearest_df = find_nearest_codes(*input_dfs, k=k, shard_rows=250, block_queries=7)
    assert rows(nearest_df) == list(reference_search(corpus, queries, k))


def test_search_terminates_early_once_result_is_exact(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 1 << 16, (50_000, 4), np.uint16)
    index, probe_calls = MultiIndex(codes), []
    original_probe = index.probe
    monkeypatch.setattr(
        index,
        "probe",
        lambda query, *args: probe_calls.append(args) or original_probe(query, *args),
    )
    distances, indices = index.nearest(
        codes[7] ^ np.array([3, 1, 1, 1], np.uint16), k=1
    )
    assert (list(distances), list(indices)) == ([5], [7])
    assert probe_calls == [(0, 0), (1, 0), (2, 0), (3, 0), (0, 1), (1, 1)]


def test_handles_nulls_duplicates_short_codes_and_fewer_than_k_rows(spark):
    edge_cases = [
        (1, b"\xff\xff"),
        (1, b"\xff\xff"),
        (2, b"\x01"),
        (3, b""),
        (4, None),
        (None, b"\0"),
    ]
    codes_df = spark.createDataFrame(edge_cases, CODES_SCHEMA).selectExpr(
        "*", "0 rank", "0 cell", "0 shard"
    )
    assert rows(find_nearest_codes(codes_df, codes_df.filter("id IN (1, 4)"))) == [
        (1, 1, 1, 0),
        (1, 2, 1, 0),
        (1, 3, 2, 15),
        (1, 4, 3, 16),
    ]
    assert find_nearest_codes(codes_df.limit(0), codes_df).isEmpty()
    assert find_nearest_codes(codes_df, codes_df.limit(0)).isEmpty()


def test_binarize_vector_sets_bits_for_positive_values(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), float("inf"), 0.5, -0.0, 2.0],
        [],
        None,
    ]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), "id int, vector array<float>"
    )
    assert rows(vectors_df.select("id", binarize_vector("vector"))) == [
        (0, b"\x86\x80"),
        (1, None),
        (2, None),
    ]
