"""Near-duplicate document clustering with SimHash fingerprints (Charikar, 2002).

Distinct fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared
by exact Hamming distance (XOR and popcount), unless their popcounts differ by more than the
radius, which rules out any match.

On its own, this is quadratic in corpus size. For large enough inputs, fingerprints are first
bucketed into pools such that any two within the radius share a pool, and each pool is tiled
independently. Pooling does not change which matches are found.

A tile fits in the CPU cache, which makes it too small to justify a Spark row, so adjacent tiles
are shuffled together as a block. A typical pool is a single block. A pool skewed by a large
cluster of near-duplicates spans several blocks, whose pairs are distributed across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, combinations_with_replacement, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from tapewatch.llm.text import document_key, to_keyed_rows, empty_if_null
from tapewatch.operators.graphs import connected_components
from tapewatch.operators.ordered import add_row_numbers
from tapewatch.operators.rows import alias_columns
from tapewatch.operators.skew import salted_join
from tapewatch.session import parallelism
from tapewatch.sources.storage import materialize

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 65_535

# Approximate cost, in comparisons, of shuffling and sorting one fingerprint into a pool.
_POOLING_COST = 4_000


@dataclass(frozen=True)
class SimHashRule:
    """Match criteria and partitioning settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        radius: Maximum Hamming distance between two matching fingerprints.
        tile_size: Number of fingerprints per tile. Does not affect the result.
        block_size: Maximum number of fingerprints per block. Does not affect the result.
        pool_size: Target number of fingerprints per pool. Does not affect the result.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_size: int = 256
    block_size: int = 32_768
    pool_size: int = 16_384

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius < _BITS:
            raise ValueError(
                "a shingle needs a word, and the radius must be from 0 to 63"
            )
        if min(self.tile_size, self.block_size, self.pool_size) < 1:
            raise ValueError(
                "tiles, blocks and pools must hold at least one fingerprint"
            )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return a text's SimHash as a bigint: the bits set in more than half of its shingle hashes.

    Only ASCII letters are lowercased. Each shingle's words are joined with spaces and hashed with
    XXH64; repeated shingles count each time. A text shorter than `shingle_words` forms a single
    shingle, and a text with no words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        values = (_compute_fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(values, pa.int64(), size=len(texts))

    return arrow_udf(fingerprint_batch, "bigint")(empty_if_null(text).cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Assign each row to its connected component of near-duplicate documents.

    Texts with no words have fingerprint 0 and are matched like any other. Rows with a null or
    duplicate id are included. Other columns are ignored.

    Returns `doc_id`, `fingerprint` as 16 hex digits, and `component_id`, the minimum id in the
    component, which is null only if all of its ids are null.
    """
    fingerprints, clusters = _fingerprint_and_cluster(documents, rule)
    return salted_join(fingerprints, clusters, ["fingerprint"]).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), _BITS // 4, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Deduplicate to exactly one row per cluster, keeping the row with the lowest id unchanged.

    Null ids sort last. Ties are broken by a hash of the text, then arbitrarily.
    """
    _, clusters = _fingerprint_and_cluster(documents, rule)
    leader_keys = clusters.filter(col("first") == col("leader")).select(
        col("leader").alias("key")
    )
    rows = to_keyed_rows(documents, document_key()).join(
        leader_keys, "key", "left_semi"
    )
    return rows.dropDuplicates(["key"]).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return edges that connect all `fingerprint` values within the radius of each other.

    The input must be materialized and distinct. Each block pair emits only a spanning forest of
    its matches, so it yields fewer edges than it has fingerprints, however dense the matches are.
    """
    blocks = materialize(_blocks(fingerprints, rule))
    # Join each full block to later blocks in popcount range, so pruned pairs are never generated.
    candidate_popcount = explode(sequence("most", col("most") + rule.radius)).alias(
        "fewest"
    )
    right_blocks = blocks.filter(col("block") > 0).select(
        "pool", "fewest", *alias_columns(other=col("block"), right=col("values"))
    )
    left_blocks = blocks.withColumnRenamed("values", "left")
    cross_pairs = (
        left_blocks.filter(size("left") == rule.block_size)
        .select("pool", "block", candidate_popcount, "left")
        .join(right_blocks, ["pool", "fewest"])
        .filter(col("block") < col("other"))
        .drop("fewest")
    )
    self_pairs = left_blocks.select(
        "pool", "block", "left", *alias_columns(other=col("block"), right=array())
    )
    num_partitions = parallelism(fingerprints.sparkSession)
    pairs = cross_pairs.unionByName(self_pairs).repartition(
        num_partitions, "pool", "block", "other"
    )
    compare = partial(_compare_block_pairs, rule)
    return pairs.select("left", "right").mapInArrow(compare, "one bigint, other bigint")


def plan_pools(count: int, rule: SimHashRule) -> tuple[list[int], int]:
    """Return the cheapest pooling plan for `count` fingerprints as (bit masks, pools per mask).

    If the bits are split into `radius + shared_bands` bands, two fingerprints within the radius
    agree on at least `shared_bands` of them. Each combination of that many bands gets a mask, and
    fingerprints that are equal under a mask share a pool. Zero shared bands means a single pool.
    """

    def count_pools(shared_bands: int) -> int:
        mask_bits = shared_bands * (_BITS // max(rule.radius + shared_bands, 1))
        return max(min(count // rule.pool_size, 2**mask_bits), 1)

    def estimate_cost(shared_bands: int) -> float:
        comparisons = count / count_pools(shared_bands) / 2
        return math.comb(rule.radius + shared_bands, shared_bands) * (
            _POOLING_COST + comparisons
        )

    shared_bands = min(range(_BITS - rule.radius + 1), key=estimate_cost)
    num_bands = rule.radius + shared_bands
    bands = [
        sum(1 << bit for bit in range(first_bit, _BITS, num_bands))
        for first_bit in range(num_bands)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(bands, shared_bands)], np.uint64
    )
    return masks.view(np.int64).tolist(), count_pools(shared_bands)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view("u1"))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _fingerprint_and_cluster(
    documents: DataFrame, rule: SimHashRule
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and cluster the distinct fingerprints.

    Returns two DataFrames: the `key` and `fingerprint` of each row, and, per fingerprint, its
    minimum key (`first`) and its cluster's minimum key (`leader`).
    """
    columns = alias_columns(
        key=document_key(), fingerprint=fingerprint("text", rule.shingle_words)
    )
    fingerprints = materialize(documents.select(*columns))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots = connected_components(link_fingerprints(distinct, rule)).toDF(
        "fingerprint", "root"
    )
    clustered = distinct.join(roots, "fingerprint", "left")
    clustered = materialize(
        clustered.withColumn("root", coalesce("root", "fingerprint"))
    )
    leaders = clustered.groupBy("root").agg(F.min("first").alias("leader"))
    return fingerprints, salted_join(clustered, leaders, ["root"])


def _blocks(fingerprints: DataFrame, rule: SimHashRule) -> DataFrame:
    """Split each pool into numbered blocks of `values`, with popcounts from `fewest` to `most`."""
    masks, num_pools = plan_pools(fingerprints.count(), rule)

    def get_pool_id(mask: Column, mask_index: Column) -> Column:
        masked = col("fingerprint").bitwiseAND(mask)
        return mask_index.cast("bigint") * num_pools + pmod(
            xxhash64(masked), lit(num_pools)
        )

    pool = explode(transform(lit(masks).cast("array<bigint>"), get_pool_id))
    pooled = fingerprints.select(
        "fingerprint", *alias_columns(ones=bit_count("fingerprint"), pool=pool)
    )
    numbered = add_row_numbers(
        pooled, ["pool"], ["ones", "fingerprint"], "number", stored=True
    )
    block = floor((col("number") - 1) / rule.block_size).alias("block")
    return numbered.groupBy("pool", block).agg(
        *alias_columns(
            fewest=F.min("ones"), most=F.max("ones"), values=collect_list("fingerprint")
        )
    )


def _compare_block_pairs(
    rule: SimHashRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            src, dst = _compare_blocks(
                left.values.to_numpy(), right.values.to_numpy(), rule
            )
            if len(src):
                yield pa.record_batch({"one": src, "other": dst})


def _compare_blocks(
    left: np.ndarray, right: np.ndarray, rule: SimHashRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each fingerprint to the root of its component within this block pair.

    `right` is a later block of the same pool, or empty to compare `left` with itself.
    """
    values = np.concatenate([_sort_by_popcount(left), _sort_by_popcount(right)])
    popcounts = np.bitwise_count(values).tolist()
    roots = np.arange(len(values))
    left_tiles = _split_into_tiles(0, len(left), rule)
    right_tiles = _split_into_tiles(len(left), len(values), rule)
    for tile_a, tile_b in (
        product(left_tiles, right_tiles)
        if right_tiles
        else combinations_with_replacement(left_tiles, 2)
    ):
        if popcounts[tile_b.start] - popcounts[
            tile_a.stop - 1
        ] > rule.radius or _in_same_component(roots, tile_a, tile_b):
            continue
        distances = np.bitwise_count(values[tile_a, None] ^ values[tile_b])
        if distances.min() <= rule.radius:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= rule.radius), distances.shape[1]
            )
            _union_pairs(roots, tile_a.start + rows, tile_b.start + columns)
    values = values.view(np.int64)
    is_non_root = values != values[roots]
    return values[is_non_root], values[roots[is_non_root]]


def _sort_by_popcount(fingerprints: np.ndarray) -> np.ndarray:
    unsigned = fingerprints.view(np.uint64)
    return unsigned[np.lexsort([unsigned, np.bitwise_count(unsigned)])]


def _split_into_tiles(start: int, end: int, rule: SimHashRule) -> list[slice]:
    return [
        slice(i, min(i + rule.tile_size, end))
        for i in range(start, end, rule.tile_size)
    ]


def _in_same_component(roots: np.ndarray, tile_a: slice, tile_b: slice) -> bool:
    """Check whether both tiles are already in one component, so comparing them adds no edges."""
    root = roots[tile_a.start]
    return (
        root == roots[tile_b.start]
        and (np.append(roots[tile_a], roots[tile_b]) == root).all()
    )


def _union_pairs(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each pair's sets in place, pointing every `roots` entry at its set's minimum index."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
