"""Data skew detection and salted joins.

Hot keys are detected from a sample, which only affects load balancing and never the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tapewatch.operators.rows import join_null_safe
from tapewatch.session import parallelism

# Spark session config: keys with fewer rows than this are not worth splitting.
MIN_SLICE_ROWS = "spark.tapewatch.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 100_000

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32


class SkewSample(NamedTuple):
    """Sampled `rows`, where `per_slice` rows represent one slice (a chunk that fits in a task)."""

    rows: DataFrame
    per_slice: int


def sample_for_skew(df: DataFrame) -> SkewSample | None:
    """Sample about 128 rows per task at any input size, or return None if `df` fits one slice."""
    spark = df.sparkSession
    row_count = df.count()
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
    if row_count <= min_slice_rows:
        return None
    slice_rows = max(
        row_count // (_SLICES_PER_TASK * parallelism(spark)), min_slice_rows
    )
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    return SkewSample(
        df.sample(samples_per_slice / slice_rows, seed=0), samples_per_slice
    )


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized `skewed_df` to a `lookup_df` with few rows per key, salting hot keys.

    Each hot key's rows are distributed across one salt per slice, and its `lookup_df` rows are
    replicated for every salt. The join is null-safe. `how` is `inner`, `left` or `left_semi`.
    """
    if (sample := sample_for_skew(skewed_df)) is None:
        return join_null_safe(skewed_df, lookup_df, keys, how)
    salt_counts = sample.rows.groupBy(*keys).agg(
        ceil(count("*") / sample.per_slice).alias("_salts")
    )
    # At most a few keys per task can fill a slice, which bounds the collect and broadcast size.
    hot_keys_arrow = salt_counts.filter(col("_salts") > 1).toArrow()
    if len(hot_keys_arrow) == 0:
        return join_null_safe(skewed_df, lookup_df, keys, how)

    hot_keys = broadcast(skewed_df.sparkSession.createDataFrame(hot_keys_arrow))
    num_salts = coalesce("_salts", lit(1))
    hashed_salt = pmod(xxhash64(*skewed_df.columns), num_salts)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    left, right = (
        join_null_safe(df, hot_keys, keys, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
        for df, salt in ((skewed_df, hashed_salt), (lookup_df, exploded_salts))
    )
    return join_null_safe(left, right, [*keys, "_salt"], how).drop("_salt")
