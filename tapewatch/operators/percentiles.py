"""Exact percentiles from value counts, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tapewatch.functions.numbers import percentile_rank
from tapewatch.operators.ordered import add_window_columns


def rank_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    small_domain: bool = False,
) -> DataFrame:
    """Prepare a histogram of (`keys`, `value_col`, `weight`) rows for `percentile`.

    Adds `rank`, the key's cumulative weight in ascending order of value, and `population`, its
    total weight. Set `small_domain` only when the number of distinct values has a fixed bound,
    because each key is then ranked in a single task.
    """
    weight = col("weight")
    if not small_domain:
        return add_window_columns(
            histogram, keys, [value_col], {"rank": weight}, {"population": weight}
        )
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "rank": F.sum(weight).over(window.orderBy(value_col)),
            "population": F.sum(weight).over(window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ranked histogram to the value at rank ceil(percent / 100 x population)."""
    meets_rank = col("rank") >= percentile_rank(col("population"), percent)
    return F.min(when(meets_rank, col(value_col)))
