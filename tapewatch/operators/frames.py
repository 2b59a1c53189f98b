"""Exact trailing-window sums that scale to skewed keys.

A plain `RANGE ... PRECEDING` window sends all rows of a key to one task and recomputes the whole
frame for every row. Three steps avoid both problems:

1. Rows are pre-aggregated per key and millisecond into *ticks*, starting on the map side.
2. Each key's ticks are split into time buckets, and the end of each bucket is copied into the next
   as overlap. A window partition therefore has at most one row per millisecond of its time range.
3. A frame's sum is the difference of two cumulative sums, so the cost per tick is independent of
   the number of rows in the frame.

The time column `ms` is in epoch milliseconds and must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, sequence, try_add, when

from tapewatch.functions.numbers import zero_if_null
from tapewatch.functions.times import MINUTE_MS, floor_to_interval
from tapewatch.operators.ordered import add_window_columns
from tapewatch.operators.rows import alias_columns


class TrailingSum(NamedTuple):
    """Specification for a sum of `column` over the inclusive range `[ms - window_ms, ms]`."""

    column: str
    window_ms: int


def aggregate_ticks(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute the given aggregates per key and millisecond."""
    return df.groupBy(*keys, "ms").agg(*alias_columns(**aggregates))


def assign_overlapping_buckets(df: DataFrame, ms: Column, overlap_ms: int) -> DataFrame:
    """Assign rows to time buckets that also include the `overlap_ms` before their start.

    Adds `bucket` and a `lead_in` flag, which is true for rows copied from the previous bucket.
    """
    if overlap_ms < 0:
        raise ValueError(f"a time window cannot be negative, got {overlap_ms} ms")
    width = max(10 * overlap_ms, MINUTE_MS)
    base_bucket = floor_to_interval(ms, width)
    buckets = sequence(
        base_bucket, floor_to_interval(ms + overlap_ms, width), lit(width)
    )
    bucketed = df.withColumn("bucket", explode(buckets))
    return bucketed.withColumn("lead_in", col("bucket") != base_bucket)


def add_trailing_sums(
    ticks: DataFrame, keys: Sequence[str], **sums: TrailingSum
) -> DataFrame:
    """Add the named trailing sums to every tick, using a single shuffle and sort.

    As in SQL, nulls are ignored and a frame with no non-null values sums to null.
    """
    ms = col("ms")
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("ms")
    cumulative = bucket_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def sum_over_frame(column: str, window_ms: int) -> Column:
        expired = bucket_window.rangeBetween(Window.unboundedPreceding, -window_ms - 1)
        frame_sum = F.sum(column).over(cumulative) - zero_if_null(
            F.sum(column).over(expired)
        )
        if not ticks.schema[column].nullable:
            return frame_sum
        last_non_null_ms = F.max(when(col(column).isNotNull(), ms)).over(cumulative)
        return when(last_non_null_ms >= ms - window_ms, frame_sum)

    return (
        assign_overlapping_buckets(
            ticks, ms, max(spec.window_ms for spec in sums.values())
        )
        .withColumns({name: sum_over_frame(*spec) for name, spec in sums.items()})
        .filter(~col("lead_in"))
        .drop("bucket", "lead_in")
    )


def add_ordered_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    window_ms: int,
    **sums: Column,
) -> DataFrame:
    """Add trailing sums over `window_ms`, ending at the current row, to a materialized DataFrame.

    `tiebreakers` order rows within a millisecond. Each row is retracted just after its window
    expires, which turns the trailing sum into a cumulative sum. Nulls count as 0.
    """
    offset_ms = when(col("_sign") < 0, window_ms + 1).otherwise(0)
    deltas = (
        df.withColumn("_sign", explode(lit([1, -1])))
        .withColumn("_at", try_add("ms", offset_ms))
        .filter(isnotnull("_at"))
    )
    signed = {name: value * col("_sign") for name, value in sums.items()}
    totals = add_window_columns(
        deltas, keys, ["_at", "_sign", *tiebreakers], sums=signed, stored=True
    )
    return totals.filter(col("_sign") > 0).drop("_sign", "_at")
