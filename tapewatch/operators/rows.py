"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tapewatch.session import parallelism

_REPEATS_PER_CHUNK = 20_000


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, matching columns by position."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters on `columns` (default: all) from being pushed below this point.

    Catalyst pushes a filter down by inlining its columns' expressions, which re-evaluates every
    regex the filter depends on. A generator acts as a barrier to this. It also blocks column
    pruning for these columns, so select only what is needed first.
    """
    columns = columns or df.columns
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(struct(*columns))))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns.

    Also use this to join a DataFrame to its own aggregate when a key may be skewed. A plain join
    would reuse the aggregate's partitioning, and AQE only splits a skewed join when both sides
    come directly from a shuffle, as they do here.
    """
    renames = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many tasks to use for expensive per-row work on a stored table.

    Returns one per input partition, or one per core if that would leave most cores idle. A table
    that fits in a single partition is too small to justify a shuffle.
    """
    num_partitions = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores if 1 < num_partitions <= num_cores // 2 else max(num_partitions, 1)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a stored table up to `estimate_task_count`. Large tables are never shuffled."""
    num_tasks = estimate_task_count(df)
    if num_tasks <= df.rdd.getNumPartitions():
        return df
    return df.repartition(num_tasks, df.columns[0])


def repeat_rows(df: DataFrame, times: str, number: str, spread_by: Column) -> DataFrame:
    """Repeat each row by the count in its `times` column, with a 1-based index in `number`.

    Repeats are first split into chunks and repartitioned by `spread_by` and chunk start, so even
    a single row with billions of repeats is exploded across many tasks.
    """
    chunk_starts = sequence(lit(1).cast("bigint"), col(times), lit(_REPEATS_PER_CHUNK))
    chunk_end = least(col("_start") + (_REPEATS_PER_CHUNK - 1), col(times))
    return (
        df.withColumn("_start", explode(when(col(times) > 0, chunk_starts)))
        .repartition(parallelism(df.sparkSession), spread_by, "_start")
        .withColumn(number, explode(sequence("_start", chunk_end)))
        .drop("_start")
    )
