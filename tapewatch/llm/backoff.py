"""Document scoring with a Stupid Backoff language model.

The model follows Brants et al., "Large Language Models in Machine Translation" (2007). Each n-gram
order uses the same relational plan:

1. Explode the documents into n-grams and hash-partition them into buckets.
2. Aggregate them into a count table with the same partitioning.
3. Join the count table to the exploded n-grams, bucket by bucket.

The joined counts are then shuffled back to their documents, where the word scores are summed.

A corpus has as many n-grams of each order as it has words, so one Spark row per n-gram would
shuffle many times the corpus size. Instead, documents are processed in blocks, n-grams are stored
as 64-bit hashes, and one row holds all of a block's n-grams for one bucket. Counts are
pre-aggregated per block, which also prevents skew from frequent words and duplicate documents.

With millions of buckets those rows would be nearly empty, so aggregation is multi-level: each block
is split into a bounded number of coarse buckets, groups of blocks are aggregated per bucket, and
the partial sums are split into finer buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from tapewatch.functions.numbers import integer_divide
from tapewatch.llm.arrays import pack_integers, ranges, rebatch, unpack_integers
from tapewatch.llm.text import select_id_and_text
from tapewatch.operators.rows import alias_columns, union_all
from tapewatch.session import parallelism, temporary_settings
from tapewatch.sources.storage import materialize

_BLOCKS_SCHEMA = "doc_ids array<bigint>, lengths binary, n_words bigint, vocabulary binary, words binary"
_NGRAMS_SCHEMA = "bucket int, block bigint, ngrams binary, counts binary"
_JOINED_SCHEMA = "bucket int, block bigint, counts binary"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unknown bigint, log10_score double"

# The shuffle files for an n-gram order are not needed once its joined counts are materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def backoff_scores(
    documents: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    alpha: float = 0.4,
    block_bytes: int = 6 << 20,
    bucket_words: int = 1 << 20,
    fan_out: int = 512,
) -> DataFrame:
    """Score each document using n-gram counts from `training`, or leave-one-out if it is omitted.

    Words are lowercased. A word's score is its n-gram count divided by the count of that n-gram's
    context, multiplied by `alpha` for each backoff needed to reach a known n-gram. A unigram's
    context count is the total word count, and an out-of-vocabulary word backs off once more, to a
    count of 1. N-grams never cross document boundaries.

    Each row is a separate document regardless of id, so duplicates add to each other's counts.
    Other columns are ignored. `block_bytes` and `bucket_words` limit memory per task, and `fan_out`
    limits the number of buckets per split. None of the three affects the result.

    Returns `doc_id`, `n_words`, `n_backoffs`, `n_unknown`, `log10_score` (summed over the words)
    and `perplexity`, which is null for a document without words.
    """
    if order < 1 or fan_out < 2 or not 0 < alpha <= 1:
        raise ValueError("needs order >= 1, fan_out >= 2 and 0 < alpha <= 1")
    spark = documents.sparkSession
    leave_one_out = training is None
    blocks = _build_word_blocks(documents, block_bytes)
    training_blocks = (
        blocks if leave_one_out else _build_word_blocks(training, block_bytes)
    )
    scored_words = _count_words(blocks)
    total_words = _count_words(training_blocks)
    n_partitions = parallelism(spark)
    target_buckets = max(
        n_partitions, math.ceil(max(scored_words, total_words) / bucket_words)
    )
    n_buckets = min(target_buckets, fan_out)
    n_groups = math.ceil(target_buckets / n_buckets)
    # With leave-one-out, an n-gram that occurs once is in no other document and can be pruned.
    min_count = 2 if leave_one_out else 1

    counts_by_order = []
    for n in range(1, order + 1):
        ngrams = _explode_ngrams(blocks, n, n_buckets, counting=leave_one_out)
        query_ngrams = ngrams_to_count = _group_ngrams(ngrams, n_groups)
        if not leave_one_out:
            ngrams_to_count = _group_ngrams(
                ngrams.union(
                    _explode_ngrams(training_blocks, n, n_buckets, counting=True)
                ),
                n_groups,
            )
        count_table = _build_count_table(
            ngrams_to_count, n_buckets, n_groups, fan_out, min_count
        )
        with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
            counts = materialize(
                query_ngrams.cogroup(count_table).applyInArrow(
                    _left_join, _JOINED_SCHEMA
                )
            )
        counts_by_order.append(counts.withColumn("n", lit(n)))

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(
            _Block(block), counts, order, alpha, total_words, leave_one_out
        )

    blocks, counts = (
        df.repartition(n_partitions, "block").groupBy("block")
        for df in (blocks, union_all(counts_by_order))
    )
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_words"))
    return (
        blocks.cogroup(counts)
        .applyInArrow(score, _SCORES_SCHEMA)
        .withColumn("perplexity", perplexity)
    )


def _build_word_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Materialize documents as numbered blocks of word hashes, about half the size of the text."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", block_bytes):
            tokens = pc.ascii_split_whitespace(pc.utf8_lower(batch["text"]))
            is_word = pc.not_equal(tokens.values, "")
            words = tokens.values.filter(is_word).dictionary_encode()
            doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
            distinct_words = words.dictionary.cast(pa.binary()).to_numpy(
                zero_copy_only=False
            )
            vocabulary = np.fromiter(
                map(xxhash.xxh3_64_intdigest, distinct_words), "<u8"
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [
                        pack_integers(np.bincount(doc_indices, minlength=len(batch)))
                    ],
                    "n_words": [len(words)],
                    "vocabulary": [vocabulary.tobytes()],
                    "words": [pack_integers(words.indices.to_numpy(), "<u4")],
                }
            )

    blocks = select_id_and_text(documents).mapInArrow(to_blocks, _BLOCKS_SCHEMA)
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _count_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


class _Block:
    """A materialized block, unpacked to one entry per word."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = unpack_integers(row["lengths"][0].as_py()).astype(np.int64)
        vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), "<u8")
        self.words = vocabulary[unpack_integers(row["words"][0].as_py(), "<u4")]
        self.words_before = ranges(np.zeros_like(self.lengths), self.lengths).astype(
            np.int32
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words that end an n-gram, and the hashes of those n-grams."""
        hashes = self.words
        for _ in range(n - 1):
            hashes = _mix_hash(np.roll(hashes, 1)) + self.words
        is_ngram_end = self.words_before >= n - 1
        return is_ngram_end, hashes[is_ngram_end]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer. The multiplier is 2**64 divided by the golden ratio."""
    values = (values ^ (values >> 31)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> 29)


def _pack_sorted(hashes: np.ndarray) -> bytes:
    return pack_integers(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_integers(packed))


def _unpack_all(column: pa.ChunkedArray, unpack=unpack_integers) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *map(unpack, column.to_pylist())])


def _bucket_ngrams(
    block_id: int, hashes: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.Table:
    """Pack sorted n-gram hashes and their counts into one row per non-empty bucket."""
    bucket_ids, starts = np.unique((hashes >> 32) * n_buckets >> 32, return_index=True)
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int32),
            "block": np.full(len(bucket_ids), block_id, np.int64),
            "ngrams": pa.array(
                map(_pack_sorted, np.split(hashes, starts)[1:]), pa.binary()
            ),
            "counts": pa.array(
                map(pack_integers, np.split(counts, starts)[1:]), pa.binary()
            ),
        }
    )


def _explode_ngrams(
    blocks: DataFrame, n: int, n_buckets: int, counting: bool
) -> DataFrame:
    """Return each block's distinct n-grams with their counts, or with 0 if `counting` is false."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            hashes, counts = np.unique(_Block(row).ngrams(n)[1], return_counts=True)
            rows = _bucket_ngrams(
                row["block"][0].as_py(), hashes, counts * counting, n_buckets
            )
            yield from rows.to_batches()

    return blocks.mapInArrow(explode, _NGRAMS_SCHEMA)


def _group_ngrams(ngrams: DataFrame, n_groups: int) -> GroupedData:
    """Group n-gram rows by bucket and block group. Consumers of the result share one shuffle."""
    keyed = ngrams.withColumn("group", pmod(xxhash64("block"), lit(n_groups)))
    n_partitions = parallelism(ngrams.sparkSession)
    return keyed.repartition(n_partitions, "bucket", "group").groupBy("bucket", "group")


def _build_count_table(
    ngrams: GroupedData, n_buckets: int, n_groups: int, fan_out: int, min_count: int
) -> GroupedData:
    """Return global counts of at least `min_count` for the n-grams in each bucket and group."""
    n_splits = min(n_groups, fan_out)

    def sum_counts(rows: pa.Table) -> pa.Table:
        hashes, inverse = np.unique(
            _unpack_all(rows["ngrams"], _unpack_sorted), return_inverse=True
        )
        counts = np.zeros(len(hashes), np.uint64)
        np.add.at(counts, inverse, _unpack_all(rows["counts"]))
        keep_mask = counts >= (min_count if n_groups == 1 else 0)
        return _bucket_ngrams(
            rows["group"][0].as_py(),
            hashes[keep_mask],
            counts[keep_mask],
            n_buckets * n_splits,
        )

    count_table = ngrams.applyInArrow(sum_counts, _NGRAMS_SCHEMA)
    if n_groups > 1:
        # These are per-group partial sums. Recurse to look up their global totals, as for blocks.
        n_parent_groups = math.ceil(n_groups / n_splits)
        partial_sums = _group_ngrams(count_table, n_parent_groups)
        totals = _build_count_table(
            partial_sums, n_buckets * n_splits, n_parent_groups, fan_out, min_count
        )
        count_table = partial_sums.cogroup(totals).applyInArrow(
            _inner_join, _NGRAMS_SCHEMA
        )
    key_columns = alias_columns(
        key=integer_divide(col("bucket"), n_splits).cast("int"), owner=col("block")
    )
    value_columns = alias_columns(
        part=col("bucket"), known=col("ngrams"), totals=col("counts")
    )
    return count_table.select(*key_columns, *value_columns).groupBy("key", "owner")


def _look_up(
    rows: pa.Table, table: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row's n-gram hashes and their totals from the count table, or 0 if missing."""
    table = table.sort_by("part")
    known_hashes = np.append(_unpack_all(table["known"], _unpack_sorted), ~np.uint64(0))
    totals = np.append(_unpack_all(table["totals"]), np.uint64(0))
    for hashes in map(_unpack_sorted, rows["ngrams"].to_pylist()):
        indices = np.searchsorted(known_hashes, hashes)
        yield hashes, totals[indices] * (known_hashes[indices] == hashes)


def _with_packed_columns(rows: pa.Table, **packed: list[bytes]) -> pa.Table:
    columns = {name: pa.array(values, pa.binary()) for name, values in packed.items()}
    return pa.table({"bucket": rows["bucket"], "block": rows["block"], **columns})


def _inner_join(rows: pa.Table, table: pa.Table) -> pa.Table:
    matches = [
        (hashes[totals > 0], totals[totals > 0])
        for hashes, totals in _look_up(rows, table)
    ]
    ngrams = [_pack_sorted(hashes) for hashes, _ in matches]
    return _with_packed_columns(
        rows, ngrams=ngrams, counts=[pack_integers(totals) for _, totals in matches]
    )


def _left_join(rows: pa.Table, table: pa.Table) -> pa.Table:
    """Return every n-gram's total. Hashes are omitted because the block matches by position."""
    return _with_packed_columns(
        rows, counts=[pack_integers(totals) for _, totals in _look_up(rows, table)]
    )


def _score_block(
    block: _Block,
    joined: pa.Table,
    order: int,
    alpha: float,
    total_words: int,
    leave_one_out: bool,
) -> pa.Table:
    doc_indices = np.repeat(
        np.arange(len(block.lengths), dtype=np.uint32), block.lengths
    )
    corpus_sizes = np.maximum(total_words - leave_one_out * block.lengths, 1)
    context_counts = corpus_sizes.astype(float)[doc_indices]
    ratio = 1 / context_counts
    matched_order = np.zeros(len(doc_indices), np.int32)
    for n in range(1, order + 1):
        is_ngram_end, hashes = block.ngrams(n)
        totals = _unpack_all(
            joined.filter(pc.equal(joined["n"], n)).sort_by("bucket")["counts"]
        )
        ngram_counts = np.zeros(len(doc_indices))
        ngram_counts[is_ngram_end] = totals[np.unique(hashes, return_inverse=True)[1]]
        if leave_one_out:
            ngram_counts[is_ngram_end] -= _frequencies(
                hashes + doc_indices[is_ngram_end]
            )
        is_known = (ngram_counts > 0) & (context_counts > 0)
        np.divide(ngram_counts, context_counts, out=ratio, where=is_known)
        matched_order[is_known] = n
        context_counts = np.roll(ngram_counts, 1)

    sum_by_document = partial(np.bincount, doc_indices, minlength=len(block.lengths))
    backoffs = sum_by_document(
        np.minimum(block.words_before + 1, order) - matched_order
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": block.lengths,
            "n_backoffs": backoffs.astype(np.int64),
            "n_unknown": sum_by_document(matched_order == 0).astype(np.int64),
            "log10_score": sum_by_document(np.log10(ratio))
            + backoffs * math.log10(alpha),
        }
    )


def _frequencies(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
