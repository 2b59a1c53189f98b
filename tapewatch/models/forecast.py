"""Forecast each active symbol's next-minute gross order notional with a log-scale regression."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    pmod,
    regr_intercept,
    regr_slope,
    when,
)

from tapewatch.functions.layouts import NEW_ORDER
from tapewatch.functions.numbers import sum_amounts, zero_if_null
from tapewatch.functions.times import MINUTE_MS, floor_to_interval
from tapewatch.models.linear import LinearModel
from tapewatch.operators.decode import read_messages
from tapewatch.operators.percentiles import percentile, rank_histogram
from tapewatch.schemas import TOTAL
from tapewatch.sources.storage import materialize

_LOOKBACK_MINUTES = (1, 5, 30, 1_440)
FEATURES = (
    "level",
    "log_orders",
    "lateness",
    *(f"level_{n}" for n in _LOOKBACK_MINUTES),
)

_TRAINING_PERCENT = 80
_RIDGE_PENALTY = 0.05

# Upper bound on predictions: the log of the largest representable notional total.
_MAX_LEVEL = 60.0


def build_minute_examples(envelopes: DataFrame) -> DataFrame:
    """Build features, `next_notional` and `held_out` for each symbol and minute with orders.

    Features use no data after their own minute. The latest 20% of rows form the holdout set.
    """
    ms, minute = col("ms"), col("minute")
    symbol_window = Window.partitionBy("symbol").orderBy(minute)
    has_next_minute = lead(minute).over(symbol_window) == minute + MINUTE_MS
    next_notional = (
        when(has_next_minute, lead("notional").over(symbol_window))
        .otherwise(0)
        .cast(TOTAL)
    )

    def trailing_mean_level(minutes: int) -> Column:
        prior_window = symbol_window.rangeBetween(Window.unboundedPreceding, -1)
        expired_window = symbol_window.rangeBetween(
            Window.unboundedPreceding, -minutes * MINUTE_MS - 1
        )
        level_sum = F.sum("level")
        return (
            zero_if_null(level_sum.over(prior_window))
            - zero_if_null(level_sum.over(expired_window))
        ) / minutes

    examples = materialize(
        read_messages(envelopes, types=[NEW_ORDER], required=["symbol", "notional"])
        .groupBy("symbol", floor_to_interval(ms, MINUTE_MS).alias("minute"))
        .agg(
            sum_amounts("notional").alias("notional"),
            log(count("*")).alias("log_orders"),
            (pmod(F.max(ms), lit(MINUTE_MS)) / MINUTE_MS).alias("lateness"),
        )
        .withColumn("level", log1p("notional"))
        .withColumns({f"level_{n}": trailing_mean_level(n) for n in _LOOKBACK_MINUTES})
        .withColumn("next_notional", next_notional)
        .withColumn("label", log1p("next_notional"))
    )
    minute_counts = examples.groupBy("minute").agg(count("*").alias("weight"))
    cutoff = rank_histogram(minute_counts, [], "minute").agg(
        percentile("minute", _TRAINING_PERCENT)
    )
    return examples.withColumn("held_out", minute >= lit(cutoff.first()[0]))


def train_forecast(examples: DataFrame) -> LinearModel:
    """Fit a ridge regression for ln(1 + next notional) on the training split."""
    training = examples.filter(~col("held_out"))
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return LinearModel(intercept=min_label or 0.0)
    return LinearModel.fit(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY), training, FEATURES
    )


def forecast(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add a `forecast` column, clamped to be finite and non-negative."""
    level = least(greatest(model.predict(), lit(0.0)), lit(_MAX_LEVEL))
    return examples.withColumn("forecast", expm1(level))


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute holdout mean squared log error for the model and a `level`-only linear baseline."""
    label, level = col("label"), col("level")
    training = forecasts.filter(~col("held_out"))
    intercept, slope = training.agg(
        coalesce(regr_intercept(label, level), avg(label), lit(0.0)),
        zero_if_null(regr_slope(label, level)),
    ).first()
    return forecasts.filter("held_out").agg(
        count("*").alias("examples"),
        avg((log1p("forecast") - label) ** 2).alias("error"),
        avg((intercept + slope * level - label) ** 2).alias("baseline_error"),
    )
