"""Skew-tolerant running sums, row numbers and previous values over a key's full history.

A window partitioned by key sorts each key in a single task. This module samples the input to find
keys too large for that, and range-partitions each into *slices* of roughly equal size, even if all
its rows share one millisecond. The window then runs per slice, and each slice is adjusted with
offsets from the key's other slices. Sampling only balances the load; it never affects the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from tapewatch.functions.numbers import zero_if_null
from tapewatch.operators.rows import block_filter_pushdown, join_null_safe
from tapewatch.operators.skew import sample_for_skew
from tapewatch.session import parallelism
from tapewatch.sources.storage import materialize


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add window columns partitioned by `keys`. Null is treated as a regular key value.

    Args:
        order_by: columns to sort by, ascending, within each key; tie order is nondeterministic.
        sums: maps each new column to an expression to sum through the current row. Nulls count as 0.
        totals: maps each new column to an expression to sum over the whole key. Nulls count as 0.
        previous: maps each new column to an expression whose last non-null value before the
            current row is returned. Over a union of two tables, this is an as-of join.
        stored: whether `df` comes from a table or cache, and so is cheap to read repeatedly.
    """
    sums = {name: zero_if_null(value) for name, value in (sums or {}).items()}
    totals = {name: zero_if_null(value) for name, value in (totals or {}).items()}
    previous = previous or {}
    df = df if stored else materialize(df)

    sliced_df = slice_skewed_keys(df, keys, order_by)
    if sliced_df is None:
        return _apply_plain_window(df, keys, order_by, sums, totals, previous)

    # Both broadcasts (boundaries and offsets) have a few rows per task, regardless of input size.
    slice_keys = [*keys, "_slice"]
    skewed_df = sliced_df.filter(isnotnull("_slice"))
    offsets_df = _compute_slice_offsets(
        skewed_df, keys, order_by, sums, totals, previous
    )
    windowed_df = _apply_plain_window(
        sliced_df, slice_keys, order_by, sums, totals, previous
    )
    return join_null_safe(
        windowed_df, broadcast(offsets_df), slice_keys, "left"
    ).select(
        *df.columns,
        *((col(name) + zero_if_null(f"_{name}")).alias(name) for name in sums),
        *(coalesce(f"_{name}", name).alias(name) for name in totals),
        *(coalesce(name, f"_{name}").alias(name) for name in previous),
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    stored: bool = False,
) -> DataFrame:
    """Add a bigint column of consecutive row numbers, starting at 1 for each key."""
    return add_window_columns(
        df, keys, order_by, sums={output_col: lit(1)}, stored=stored
    )


def slice_skewed_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Add a `_slice` index to a materialized DataFrame, or return None if no key is skewed.

    The index increases with the sort order within a skewed key, and is null for other keys.
    """
    boundaries = _compute_slice_boundaries(df, keys, order_by)
    return None if boundaries is None else _with_slice(df, boundaries, keys, order_by)


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> pa.Table | None:
    """Return each skewed key's sorted slice boundaries as `_cuts`, or None if no key is skewed.

    The boundaries are collected to the driver so they stay the same across uses and task retries.
    """
    if (sample := sample_for_skew(df)) is None:
        return None
    boundaries = (
        sample.rows.select(*keys, struct(*order_by).alias("_place"))
        .withColumn(
            "_number", row_number().over(Window.partitionBy(*keys).orderBy("_place"))
        )
        .filter(col("_number") % sample.per_slice == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_place")).alias("_cuts"))
        .toArrow()
    )
    return boundaries if len(boundaries) else None


def _with_slice(
    df: DataFrame, boundaries: pa.Table, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `_slice`, the count of the key's boundaries at or before the row; null if it has none."""
    boundaries_df = df.sparkSession.createDataFrame(boundaries)
    if keys:
        sliced_df = join_null_safe(df, broadcast(boundaries_df), keys, "left")
    else:
        sliced_df = df.withColumn("_cuts", boundaries_df.scalar())
    sliced_df = sliced_df.withColumn("_slice", when(isnotnull("_cuts"), 0))
    # Unroll the binary search so it stays within whole-stage codegen.
    for bit in reversed(
        range(max(len(bounds) for bounds in boundaries["_cuts"]).bit_length())
    ):
        candidate = col("_slice") + 2**bit
        can_advance = get("_cuts", candidate - 1) <= struct(*order_by)
        sliced_df = sliced_df.withColumn(
            "_slice", when(can_advance, candidate).otherwise(col("_slice"))
        )
    return block_filter_pushdown(sliced_df.drop("_cuts"), "_slice")


def _apply_plain_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Add the window columns without skew handling, for keys known to be small."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    if keys:
        # Repartition explicitly: AQE would size this stage by its narrow input, not the downstream work.
        df = df.repartition(parallelism(df.sparkSession), *keys)
    return df.select(
        "*",
        *(
            F.sum(value).over(running_window).alias(name)
            for name, value in sums.items()
        ),
        *(F.sum(value).over(full_window).alias(name) for name, value in totals.items()),
        *(
            last(value, True).over(preceding_window).alias(name)
            for name, value in previous.items()
        ),
    )


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Return one row per slice, with each new column's cross-slice value as `_<name>`."""
    sort_key = struct(*order_by)
    summaries = sliced_df.groupBy(*keys, "_slice").agg(
        *(F.sum(value).alias(name) for name, value in {**sums, **totals}.items()),
        *(
            max_by(value, when(value.isNotNull(), sort_key)).alias(name)
            for name, value in previous.items()
        ),
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return summaries.select(
        *keys,
        "_slice",
        *(F.sum(name).over(preceding_window).alias(f"_{name}") for name in sums),
        *(F.sum(name).over(full_window).alias(f"_{name}") for name in totals),
        *(
            last(name, True).over(preceding_window).alias(f"_{name}")
            for name in previous
        ),
    )
