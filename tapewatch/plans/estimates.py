"""Queries based on sketches, sampling and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis

from tapewatch.models import (
    forecast,
    latency,
    order_sizes,
    reject_risk,
    styles,
    symbol_limits,
)
from tapewatch.models.linear import LinearModel
from tapewatch.operators import sketches
from tapewatch.operators.alerts import DEFAULT_ALERT_RULE, AlertRule
from tapewatch.sources import tables
from tapewatch.sources.storage import materialize, output_folder, write_table


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order notional percentiles per symbol over the full history."""
    return sketches.approx_notional_quantiles(tables.envelopes(spark, data_dir))


def approx_active_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily `sketches` and use them to estimate the distinct sessions ordering each symbol."""
    daily_sketches = sketches.daily_session_sketches(tables.envelopes(spark, data_dir))
    return sketches.active_sessions(
        write_table(daily_sketches, f"{output_folder(spark, target)}/sketches")
    )


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter (session, symbol) pairs by order count, using bounded memory."""
    return sketches.approx_heavy_pairs(tables.envelopes(spark, data_dir))


def approx_rolling_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Screen for gross notional breaches with the window widened to one-second buckets."""
    return sketches.approx_rolling_alerts(tables.envelopes(spark, data_dir), rule)


def sample_whole_orders(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic 10% sample of orders together with their replies."""
    return sketches.sample_whole_orders(tables.envelopes(spark, data_dir), seed=seed)


def learned_symbol_limits(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> DataFrame:
    """Learn each symbol's alert limit from prior days and write the results to `limits`."""
    limits = symbol_limits.learned_symbol_limits(
        tables.envelopes(spark, data_dir), rule
    )
    return write_table(limits, f"{output_folder(spark, target)}/limits")


def reject_risk_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save a reject probability `model`, score each reply and write `quality` metrics."""
    target = output_folder(spark, target)
    examples = materialize(
        reject_risk.build_reply_examples(tables.envelopes(spark, data_dir))
    )
    reject_risk.RejectRiskModel.train(examples, f"{target}/model")
    scored = reject_risk.RejectRiskModel.load(spark, f"{target}/model").score(examples)
    write_table(reject_risk.evaluate_risk_scores(scored), f"{target}/quality")
    return scored.select("record_id", "rejected", "held_out", "risk")


def session_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Cluster sessions into four trading styles, saving the scaling and centroids as `model`."""
    features = materialize(
        styles.build_session_features(tables.envelopes(spark, data_dir))
    )
    model = styles.StyleModel.fit(features, seed=seed)
    model.save(spark, f"{output_folder(spark, target)}/model")
    return model.assign(features)


def notional_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Forecast next-minute order notional per symbol, saving the `model` and `quality` metrics."""
    target = output_folder(spark, target)
    examples = forecast.build_minute_examples(tables.envelopes(spark, data_dir))
    forecast.train_forecast(examples).save(spark, f"{target}/model")
    forecasts = forecast.forecast(examples, LinearModel.load(spark, f"{target}/model"))
    write_table(forecast.evaluate_forecasts(forecasts), f"{target}/quality")
    minute_start = timestamp_millis("minute").alias("minute_start")
    return forecasts.select(
        "symbol", minute_start, "notional", "next_notional", "held_out", "forecast"
    )


def latency_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-host model of reply latency as a function of session order rate."""
    return latency.fit_latency_load_model(tables.envelopes(spark, data_dir))


def unusual_order_sizes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each session's baseline order quantity to `profiles` and flag outlier orders."""
    orders = materialize(
        order_sizes.extract_order_sizes(tables.envelopes(spark, data_dir))
    )
    path = f"{output_folder(spark, target)}/profiles"
    return order_sizes.find_outlier_orders(
        orders, write_table(order_sizes.build_size_profiles(orders), path)
    )
