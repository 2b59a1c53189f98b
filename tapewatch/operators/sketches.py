"""Approximate queries that trade a known error for bounded memory or less computation."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    timestamp_millis,
)

from tapewatch.functions.layouts import NEW_ORDER, ORDER_AND_REPLY_TYPES
from tapewatch.functions.numbers import deterministic_randint
from tapewatch.functions.times import SECOND_MS, floor_to_interval, utc_date
from tapewatch.operators.alerts import (
    DEFAULT_ALERT_RULE,
    AlertRule,
    find_breaching_ticks,
    new_orders,
)
from tapewatch.operators.decode import read_messages
from tapewatch.operators.skew import salted_join
from tapewatch.schemas import AMOUNT, ENVELOPE_FIELDS, TOTAL
from tapewatch.sources.storage import materialize

_PAIR_KEYS = ["fixlog_session", "symbol"]

# 2^13 registers: at most about 4 KB per sketch, with a standard error of about 1.2%.
_SESSION_SKETCH_BITS = 13

_SAMPLE_RESOLUTION = 1_000_000


def _read_orders_with_duplicates(
    envelopes: DataFrame, *required: str, timed: bool = False
) -> DataFrame:
    return read_messages(
        envelopes, types=[NEW_ORDER], required=required, timed=timed, distinct=False
    )


def approx_notional_quantiles(
    envelopes: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 order notional per symbol, within `rank_error`."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        col("notional").cast("double"),
        list(quantiles.values()),
        math.ceil(1 / rank_error),
    )

    def to_clamped_amount(estimate: Column) -> Column:
        """Cast to `AMOUNT`, clamping to the observed range in case of floating-point error."""
        clamped = least(
            greatest(estimate.cast(TOTAL), F.min("notional")), F.max("notional")
        )
        return clamped.cast(AMOUNT)

    return (
        _read_orders_with_duplicates(envelopes, "symbol", "notional")
        .groupBy("symbol")
        .agg(
            count("*").alias("new_orders"),
            *(
                to_clamped_amount(estimates[i]).alias(name)
                for i, name in enumerate(quantiles)
            ),
        )
    )


def daily_session_sketches(envelopes: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog `sketch` of sessions per symbol and day."""
    # Add a prefix because the sketch ignores empty strings, but an empty session name must count.
    session = concat(lit("@"), "fixlog_session")
    return (
        _read_orders_with_duplicates(envelopes, *_PAIR_KEYS, timed=True)
        .groupBy("symbol", utc_date(col("ms")).alias("log_date"))
        .agg(
            count("*").alias("new_orders"),
            hll_sketch_agg(session, _SESSION_SKETCH_BITS).alias("sketch"),
        )
    )


def active_sessions(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `sessions` per symbol and day, plus an all-days rollup with a null date."""
    keys = ["symbol", "log_date"]
    return sketches.groupingSets([keys, keys[:1]], *keys).agg(
        F.sum("new_orders").alias("new_orders"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("sessions"),
    )


def _build_misra_gries_summary(
    batches: Iterator[pa.RecordBatch], max_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries summary, plus a null-key row with its total order count."""
    summary, total = None, 0
    for batch in batches:
        total += pc.sum(batch["orders"], min_count=0).as_py()
        batches_to_merge = (
            [batch] if summary is None else [batch, *summary.to_batches()]
        )
        counts = pa.Table.from_batches(batches_to_merge).group_by(
            _PAIR_KEYS, use_threads=False
        )
        counts = counts.aggregate([("orders", "sum")])
        order_counts = counts["orders_sum"].to_numpy()
        if len(order_counts) > max_counters:
            order_counts = (
                order_counts
                - np.partition(order_counts, -max_counters - 1)[-max_counters - 1]
            )
        summary = pa.table(
            [*counts.select(_PAIR_KEYS).columns, order_counts], schema=batch.schema
        )
        summary = summary.filter(order_counts > 0)
    if summary is not None:
        rows = [*summary.to_pylist(), {"orders": total}]
        schema = pa.schema([field.with_nullable(True) for field in summary.schema])
        yield pa.RecordBatch.from_pylist(rows, schema)


def approx_heavy_pairs(envelopes: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all (session, symbol) pairs with more than `min_share` of orders in a single pass.

    Each task keeps a fixed number of counters, and the summaries are merged by addition (Agarwal
    et al., "Mergeable Summaries", 2012). Estimates never overcount, and undercount by less than
    `min_share / 4` of all orders, so pairs as low as `0.75 * min_share` may also be returned.
    """
    max_counters = math.ceil(4 / min_share)
    orders = _read_orders_with_duplicates(envelopes, *_PAIR_KEYS).select(
        *_PAIR_KEYS, lit(1).cast("bigint").alias("orders")
    )
    summaries = orders.mapInArrow(
        lambda batches: _build_misra_gries_summary(batches, max_counters),
        "fixlog_session string, symbol string, orders bigint",
    )
    merged = materialize(
        summaries.groupBy(*_PAIR_KEYS).agg(F.sum("orders").alias("estimated_orders"))
    )
    total = merged.filter(col("symbol").isNull()).select("estimated_orders").scalar()
    return (
        merged.filter(col("symbol").isNotNull())
        .withColumn("total_orders", total)
        .filter(
            col("estimated_orders")
            > col("total_orders") * (min_share - 1 / max_counters)
        )
    )


def approx_rolling_alerts(
    envelopes: DataFrame,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    bucket_ms: int = SECOND_MS,
) -> DataFrame:
    """Screen for breaches using window frames widened to whole time buckets of `bucket_ms`.

    The widened frame contains the exact one, so there are no false negatives, and the window has
    one row per bucket instead of one per millisecond.
    """
    orders = materialize(new_orders(envelopes)).withColumns(
        {
            "log_time": timestamp_millis("ms"),
            "ms": floor_to_interval(col("ms"), bucket_ms),
        }
    )
    widened_rule = AlertRule(
        math.ceil(rule.window_ms / bucket_ms) * bucket_ms, rule.threshold
    )
    return salted_join(
        orders, find_breaching_ticks(orders, widened_rule), ["symbol", "ms"]
    ).select(
        "record_id",
        "symbol",
        "log_time",
        col("gross_notional").alias("estimated_notional"),
    )


def sample_whole_orders(
    envelopes: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample orders together with all their replies and duplicates, without a shuffle.

    Sampling is deterministic and depends only on the seed, session and client order ID.
    """
    order_keys = ["fixlog_session", "client_order_id"]
    messages = read_messages(
        envelopes,
        "fixlog_timestamp",
        "fixlog_message",
        types=ORDER_AND_REPLY_TYPES,
        required=order_keys,
        timed=False,
        distinct=False,
    )
    is_sampled = (
        deterministic_randint(_SAMPLE_RESOLUTION, seed, "sample", *order_keys)
        < fraction * _SAMPLE_RESOLUTION
    )
    return messages.filter(is_sampled).select(
        "record_id", "client_order_id", *ENVELOPE_FIELDS
    )
