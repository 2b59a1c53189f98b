"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing.

The method follows Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with
Multi-Index Hashing" (2014). Codes are split into segments, each with its own hash table. A search
increases the radius in each table in turn and verifies the candidates against the full code.
After `t + 1` steps every code within `t` bits has been visited, so the search stops as soon as
the k-th distance is at most `t`.

The corpus is hash-partitioned into shards. Each shard is indexed in the task that searches it for
a block of queries.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    get,
    length,
    lit,
    lpad,
    nanvl,
    pmod,
    row_number,
    rpad,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from tapewatch.llm.arrays import lengths_to_offsets, from_binary, ranges
from tapewatch.session import parallelism

_SEGMENT_BITS = 16
_NEIGHBOURS_SCHEMA = "query_id bigint, id bigint, distance int"


def binarize_vector(vector: Column | str) -> Column:
    """Encode a vector as bytes with one bit per component, MSB first, set for positive values.

    Null and NaN components map to 0. A null or empty vector returns null.
    """

    def encode_hex_byte(byte_index: Column) -> Column:
        components = (
            nanvl(get(vector, 8 * byte_index + bit), lit(0.0)) for bit in range(8)
        )
        value = sum(
            when(component > 0, 128 >> bit).otherwise(0)
            for bit, component in enumerate(components)
        )
        return lpad(F.hex(value), 2, "0")

    byte_indices = sequence(lit(0), ((size(vector) - 1) / 8).cast("int"))
    return when(
        size(vector) > 0,
        unhex(array_join(transform(byte_indices, encode_hex_byte), "")),
    )


def find_nearest_codes(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 20,
    block_queries: int = 1 << 16,
) -> DataFrame:
    """Find the `k` nearest corpus rows for each query. Both inputs have a bigint `id` and a `code`.

    Ties are broken by lowest id, and a query that is in the corpus matches itself. Rows with a null
    id or code are dropped, and shorter codes are right-padded with zeros. Duplicate corpus rows
    count separately; queries are deduplicated by id, keeping the smallest code. Other columns are
    ignored. `shard_rows` and `block_queries` limit memory and run time per task.

    Returns `query_id`, a 1-based `rank`, `id` and the Hamming `distance`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus, queries = (
        df.select(col("id").cast("bigint"), "code").dropna() for df in (corpus, queries)
    )
    queries = queries.groupBy("id").agg(F.min("code").alias("code"))
    (n_rows, row_bytes), (n_queries, query_bytes) = (
        df.agg(F.count("*"), F.max(length("code"))).first() for df in (corpus, queries)
    )
    n_segments = math.ceil(8 * max(row_bytes or 1, query_bytes or 1) / _SEGMENT_BITS)
    n_shards = max(math.ceil(n_rows / shard_rows), 1)
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_queries / block_queries), math.ceil(n_cores / n_shards))

    def partition_and_replicate(
        df: DataFrame,
        bucket_column: str,
        n_buckets: int,
        replica_column: str,
        n_replicas: int,
    ) -> GroupedData:
        """Hash each row to a bucket, and replicate it for every bucket of the other input."""
        replicated = df.select(
            "id",
            rpad("code", n_segments * _SEGMENT_BITS // 8, lit(b"\0")).alias("code"),
            pmod(xxhash64("id"), lit(n_buckets)).alias(bucket_column),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_column),
        )
        cell = (col("shard").cast("bigint") * n_blocks + col("block")).alias("cell")
        return (
            replicated.select("id", "code", cell)
            .repartition(n_partitions, "cell")
            .groupBy("cell")
        )

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k)

    n_partitions = parallelism(corpus.sparkSession)
    sharded = partition_and_replicate(corpus, "shard", n_shards, "block", n_blocks)
    cogrouped = sharded.cogroup(
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    ranked = cogrouped.applyInArrow(search, _NEIGHBOURS_SCHEMA).withColumn("rank", rank)
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "id", "distance")


class MultiIndex:
    """An index with one hash table per code segment. Each code is a row of 16-bit integers."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        keys = np.arange(1 << _SEGMENT_BITS)
        self._flips = [
            keys[np.bitwise_count(keys) == popcount]
            for popcount in range(_SEGMENT_BITS + 1)
        ]
        self._rows = [np.argsort(segment, kind="stable") for segment in codes.T]
        self._bounds = [
            lengths_to_offsets(np.bincount(segment, minlength=len(keys)))
            for segment in codes.T
        ]

    def probe(self, query: np.ndarray, segment: int, radius: int) -> np.ndarray:
        """Return the indices of rows that differ from the query in exactly `radius` bits of `segment`."""
        keys = self._flips[radius] ^ query[segment]
        offsets = self._bounds[segment]
        return self._rows[segment][
            ranges(offsets[keys], offsets[keys + 1] - offsets[keys])
        ]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of the `k` nearest codes; lower indices win ties."""
        n_codes, n_segments = self._codes.shape
        k = min(k, n_codes)
        # Pack distance and row index into one integer, so that a single sort orders by both.
        top_k = np.zeros(0, np.int64)
        for covered_distance in count():
            radius, segment = divmod(covered_distance, n_segments)
            row_indices = self.probe(query, segment, radius)
            distances = np.bitwise_count(self._codes[row_indices] ^ query).sum(
                axis=1, dtype=np.int64
            )
            candidates = distances * n_codes + row_indices
            top_k = np.union1d(
                top_k,
                candidates[candidates < top_k[-1]] if len(top_k) == k else candidates,
            )
            top_k = top_k[:k]
            if len(top_k) == k and top_k[-1] // n_codes <= covered_distance:
                return np.divmod(top_k, n_codes)


def _extract_ids_and_codes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    codes, _ = from_binary(table["code"].combine_chunks(), "u2")
    return table["id"].to_numpy(), codes.reshape(len(table), -1)


def _first_k_rows_per_code(codes: np.ndarray, k: int) -> np.ndarray:
    """Return sorted indices of the first `k` rows per code. Later duplicates can't be in the top k."""
    order = np.lexsort(codes.T)
    is_excess = np.zeros(len(order), bool)
    is_excess[k:] = (codes[order[k:]] == codes[order[:-k]]).all(axis=1)
    return np.sort(order[~is_excess])


def _search_shard(shard: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(shard) and len(query_block):
        ids, codes = _extract_ids_and_codes(shard)
        eligible = _first_k_rows_per_code(codes, k)
        index = MultiIndex(codes[eligible])
        for query_id, query in zip(*_extract_ids_and_codes(query_block)):
            distances, row_indices = index.nearest(query, k)
            results.append(
                [
                    np.full(len(row_indices), query_id),
                    ids[eligible[row_indices]],
                    distances,
                ]
            )
    query_ids, ids, distances = np.concatenate(results, axis=1)
    return pa.table(
        {"query_id": query_ids, "id": ids, "distance": distances.astype(np.int32)}
    )
