"""Model reply latency as a function of session order rate, per host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tapewatch.functions.text import extract_session_host
from tapewatch.functions.times import SECOND_MS
from tapewatch.operators.frames import TrailingSum, aggregate_ticks, add_trailing_sums
from tapewatch.operators.orders import match_orders, orders_and_replies

# The normal equations subtract large, nearly equal products, so use exact decimal sums.
_INTEGRAL_DECIMAL = "decimal(19,0)"


def fit_latency_load_model(
    envelopes: DataFrame, timeout_ms: int = SECOND_MS, load_window_ms: int = SECOND_MS
) -> DataFrame:
    """Fit a per-host least-squares regression of latency on load, using orders with a reply.

    Load is the number of orders the session placed in the trailing window ending at that order.
    `base_ms` and `ms_per_order` are null for a host with constant load.
    """
    keys = ["fixlog_session"]
    envelopes_with_host = envelopes.filter(col("fixlog_session").contains("@"))
    session_ticks = aggregate_ticks(
        match_orders(orders_and_replies(envelopes_with_host), timeout_ms),
        keys,
        orders=count("*"),
        answered=count("latency_ms"),
        waited_ms=F.sum("latency_ms"),
    )
    ticks_with_load = add_trailing_sums(
        session_ticks, keys, load=TrailingSum("orders", load_window_ms)
    )

    weight, load, total_latency = (
        col(name).cast(_INTEGRAL_DECIMAL) for name in ("answered", "load", "waited_ms")
    )
    n = F.sum(weight)
    sum_x = F.sum(weight * load)
    sum_y = F.sum(total_latency)
    scaled_covariance = (n * F.sum(load * total_latency) - sum_x * sum_y).cast("double")
    scaled_variance = (n * F.sum(weight * load * load) - sum_x * sum_x).cast("double")
    slope = try_divide(scaled_covariance, scaled_variance)
    mean_load = sum_x.cast("double") / n
    mean_latency = sum_y.cast("double") / n
    return (
        ticks_with_load.filter(col("answered") > 0)
        .groupBy(extract_session_host(col("fixlog_session")).alias("host"))
        .agg(
            F.sum("answered").alias("samples"),
            mean_load.alias("mean_load"),
            mean_latency.alias("mean_latency_ms"),
            (mean_latency - slope * mean_load).alias("base_ms"),
            slope.alias("ms_per_order"),
        )
    )
