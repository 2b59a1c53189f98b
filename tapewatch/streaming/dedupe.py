"""Streaming deduplication of redelivered messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tapewatch.functions.times import MINUTE_MS, floor_to_interval
from tapewatch.operators.envelopes import message_digest
from tapewatch.operators.rows import block_filter_pushdown, alias_columns
from tapewatch.schemas import DELIVERED_ENVELOPES, ENVELOPE_FIELDS
from tapewatch.sources.batch_tables import BatchOutput, CarryoverState
from tapewatch.sources.storage import cached
from tapewatch.streaming.job import LiveJob

# Maximum number of 64-bit words in the duplicate bitmap, regardless of batch size.
_BITMAP_WORDS = 2**19


def dedupe_records(
    envelopes: DataFrame,
    target: str,
    memory_ms: int = 10 * MINUTE_MS,
    flush_ms: int = MINUTE_MS,
) -> LiveJob:
    """Append each delivery to `passed` unless a duplicate arrived at most `memory_ms` earlier.

    Dropped duplicates also refresh the TTL. `dropDuplicatesWithinWatermark` would not do that, would
    keep an arbitrary copy, and would shuffle all copies to one task. State is therefore a table
    of digests carried over between micro-batches.

    A message seen only once is written without shuffling its text.
    """
    job = LiveJob(envelopes.sparkSession, target, flush_ms)
    ttl_us = memory_ms * 1000
    state = CarryoverState(
        job.spark, job.path("recent_messages"), "digest binary, seen_us bigint"
    )
    output = BatchOutput(job.spark, job.path("passed"), DELIVERED_ENVELOPES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries = batch_df.select(
            message_digest().alias("digest"),
            unix_micros("arrived_at").alias("seen_us"),
            struct("arrived_at", "record_id", *ENVELOPE_FIELDS).alias("delivery"),
        )
        state_df = state.receive(batch_id)
        occurrences = state_df.unionByName(deliveries.drop("delivery"))
        with cached(occurrences), cached(
            _build_duplicate_bitmap(occurrences)
        ) as bitmap:
            flagged_df = _flag_possible_duplicates(deliveries, bitmap)
            deduped_df = _deduplicate_deliveries(
                state_df, flagged_df.filter("may_repeat"), ttl_us
            )
            unique_df = flagged_df.filter(~col("may_repeat")).select("delivery.*")
            output.commit(deduped_df.unionByName(unique_df), batch_id)
            state.leave(_prune_expired_state(occurrences, ttl_us), batch_id)

    job.for_each_batch("passed", envelopes, process_batch, output.read)
    return job


def _place(hash_col: str) -> list[Column]:
    """Return the bitmap position of a hash as a `word` index and a `bit` mask."""
    word = pmod(shiftright(hash_col, 6), lit(_BITMAP_WORDS))
    return alias_columns(word=word, bit=expr(f"shiftleft(1L, int({hash_col} & 63))"))


def _build_duplicate_bitmap(sightings: DataFrame) -> DataFrame:
    """Build a bitmap (`word`, `bits`) with a bit set for each digest that occurs more than once."""
    counts = sightings.groupBy(xxhash64("digest").alias("hash")).count()
    positions = counts.filter(col("count") > 1).select(*_place("hash"))
    return positions.groupBy("word").agg(bit_or("bit").alias("bits"))


def _flag_possible_duplicates(deliveries: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Add `may_repeat`, which is true if the delivery's bit is set in the bitmap.

    False positives from bit collisions go through deduplication unnecessarily, but are still kept.
    """
    hashed_df = deliveries.withColumn("hash", xxhash64("digest")).select(
        "*", *_place("hash")
    )
    is_set = coalesce("bits", lit(0)).bitwiseAND(col("bit")) != 0
    flagged_df = hashed_df.join(broadcast(bitmap), "word", "left").withColumn(
        "may_repeat", is_set
    )
    return block_filter_pushdown(
        flagged_df.select(*deliveries.columns, "may_repeat"), "may_repeat"
    )


def _deduplicate_deliveries(
    state_df: DataFrame, deliveries: DataFrame, ttl_us: int
) -> DataFrame:
    """Deduplicate deliveries by aggregating each message into time buckets of `ttl_us`.

    All copies in a bucket are within the TTL of each other, so only the first can be kept, and only
    if the bucket has no occurrence in state and the previous bucket's last occurrence has expired.
    Each timestamp is also emitted to the next bucket, so that one aggregation checks both conditions.
    """
    occurrences = state_df.unionByName(deliveries, allowMissingColumns=True)
    seen_us = col("seen_us")
    delivery = col("delivery")
    bucket = floor_to_interval(seen_us, ttl_us)
    curr_cols = alias_columns(
        slot=bucket, delivery=delivery, before_us=when(delivery.isNull(), seen_us)
    )
    next_cols = alias_columns(
        slot=bucket + ttl_us, delivery=lit(None), before_us=seen_us
    )
    buckets = (
        occurrences.select(
            "digest", inline(array(struct(*curr_cols), struct(*next_cols)))
        )
        .groupBy("digest", "slot")
        .agg(F.min("delivery").alias("delivery"), F.max("before_us").alias("before_us"))
    )
    is_duplicate = unix_micros("delivery.arrived_at") - col("before_us") <= ttl_us
    return buckets.filter(delivery.isNotNull() & ~is_duplicate.eqNullSafe(True)).select(
        "delivery.*"
    )


def _prune_expired_state(sightings: DataFrame, ttl_us: int) -> DataFrame:
    """Keep each message's last occurrence per bucket, if within `ttl_us` of the latest overall."""
    cutoff_us = sightings.agg(F.max("seen_us") - ttl_us).scalar()
    return (
        sightings.filter(col("seen_us") >= cutoff_us)
        .groupBy("digest", floor_to_interval(col("seen_us"), ttl_us).alias("slot"))
        .agg(F.max("seen_us").alias("seen_us"))
        .drop("slot")
    )
