"""Streaming gross notional alerts based on arrival time, event time or processing time.

Spark has no per-row sliding frame on streams, a sliding `window` would delay alerts until it
closed, and a watermark would silently drop late orders. Each micro-batch therefore applies the
batch rule to its own orders plus the last window of orders, carried over from the previous batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    current_timestamp,
    isnotnull,
    lit,
    unix_millis,
    when,
)

from tapewatch.functions import fix
from tapewatch.functions.layouts import NEW_ORDER
from tapewatch.operators.alerts import (
    DEFAULT_ALERT_RULE,
    AlertRule,
    alert_columns,
    filter_above_threshold,
    with_window_totals,
    new_orders,
    build_alerts,
)
from tapewatch.operators.delivery import BUFFER_MS, LATE_THRESHOLD_MS
from tapewatch.operators.envelopes import log_ms, parse_records
from tapewatch.operators.frames import add_ordered_trailing_sums
from tapewatch.operators.rows import alias_columns
from tapewatch.schemas import AMOUNT, TOTAL
from tapewatch.sources.batch_tables import BatchOutput, CarryoverState
from tapewatch.streaming.decoding import decode_records_once, decode_stream
from tapewatch.streaming.job import FLUSH_MS, LiveJob

_TICKS_SCHEMA = (
    f"symbol string, ms bigint, quantity bigint, notional {TOTAL}, orders bigint"
)
_ORDERS_SCHEMA = (
    "record_id bigint, arrived_at timestamp, symbol string, ms bigint, quantity int, "
    f"notional {AMOUNT}"
)
_ALERTS_SCHEMA = (
    f"TotalGrossNotionalSymbol string, TotalGrossQuantity bigint, TotalGrossNotional {TOTAL}, "
    "TotalGrossOrderCount bigint, EventTimeStamp string"
)

# Earlier than any timestamp with a four-digit year.
_MIN_TIME_MS = -(10**15)


class _TickAlertEvaluator:
    """Evaluates orders by tick (symbol and millisecond) once the watermark reaches them.

    State holds one row per tick, regardless of a symbol's order volume.
    """

    def __init__(self, job: LiveJob, rule: AlertRule, disorder_ms: int):
        self._rule = rule
        self._disorder_ms = disorder_ms
        self._recent = CarryoverState(
            job.spark, job.path("recent_ticks"), _TICKS_SCHEMA
        )
        self.alerts = BatchOutput(job.spark, job.path("alerts"), _ALERTS_SCHEMA)
        self.late = BatchOutput(job.spark, job.path("late_orders"), _ORDERS_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch with `clock_ms`. Order rows also have `ms` and the order fields."""
        ms, window_ms = col("ms"), self._rule.window_ms
        prev_watermark = self._recent.receive_mark(batch_id, _MIN_TIME_MS)
        new_ticks = batch_df.groupBy("symbol", "ms").agg(
            *alias_columns(
                quantity=F.sum("quantity"),
                notional=F.sum("notional"),
                orders=count("ms"),
            ),
            *alias_columns(clock_ms=F.max("clock_ms"), waiting=count("ms") > 0),
        )
        # Retain two windows so that orders read up to one window late still get a complete frame.
        state_df = self._recent.receive(batch_id).filter(
            ms > prev_watermark - 2 * window_ms
        )
        ticks = state_df.withColumn("waiting", ms > prev_watermark).unionByName(
            new_ticks, True
        )
        ticks = self._recent.leave(ticks, batch_id)

        min_pending_expr = F.min(when(col("waiting"), ms))
        clock_ms, min_pending_ms = ticks.agg(
            F.max("clock_ms"), min_pending_expr
        ).first()
        watermark = prev_watermark
        if clock_ms is not None:
            watermark = max(watermark, clock_ms - self._disorder_ms - 1)
        self._recent.leave_mark(watermark, batch_id)
        if min_pending_ms is not None and min_pending_ms <= watermark:
            totals = with_window_totals(
                ticks.filter(ms <= watermark), window_ms
            ).filter("waiting")
            self.alerts.commit(build_alerts(totals, self._rule.threshold), batch_id)
        if min_pending_ms is not None and min_pending_ms <= prev_watermark:
            self.late.commit(
                batch_df.filter(ms <= prev_watermark).drop("clock_ms"), batch_id
            )


class _OrderAlertEvaluator:
    """Evaluates each order in the micro-batch that reads it, over a frame ending at that order."""

    def __init__(self, job: LiveJob, rule: AlertRule):
        self._rule = rule
        self._recent = CarryoverState(
            job.spark, job.path("recent_orders"), _ORDERS_SCHEMA
        )
        self.alerts = BatchOutput(
            job.spark, job.path("alerts"), f"record_id bigint, {_ALERTS_SCHEMA}"
        )

    def apply(self, orders: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of orders timestamped by `ms`. Duplicate rows count once."""
        window_ms = self._rule.window_ms
        prev_max_ms = self._recent.receive_mark(batch_id, _MIN_TIME_MS)
        state_df = self._recent.receive(batch_id).filter(
            col("ms") >= prev_max_ms - window_ms
        )
        incoming_df = orders.select(*state_df.columns).withColumn("fresh", lit(True))
        merged_df = state_df.withColumn("fresh", lit(False)).union(incoming_df)
        merged_df = merged_df.groupBy(*state_df.columns).agg(
            bool_and("fresh").alias("fresh")
        )
        merged_df = self._recent.leave(merged_df, batch_id)
        max_ms, has_new_orders = merged_df.agg(F.max("ms"), bool_or("fresh")).first()
        self._recent.leave_mark(max_ms if has_new_orders else prev_max_ms, batch_id)
        if has_new_orders:
            totals = add_ordered_trailing_sums(
                merged_df,
                ["symbol"],
                ["fresh", "arrived_at", "record_id"],
                window_ms,
                TotalGrossQuantity=col("quantity"),
                TotalGrossNotional=col("notional"),
                TotalGrossOrderCount=lit(1),
            )
            breaches = filter_above_threshold(
                totals.filter("fresh"), self._rule.threshold
            )
            self.alerts.commit(breaches.select("record_id", *alert_columns()), batch_id)


def _is_new_order() -> Column:
    return fix.type_code(col("fixlog_message")) == NEW_ORDER


def _start_tick_alerts(
    job: LiveJob,
    envelopes: DataFrame,
    order_ms: Column,
    rule: AlertRule,
    disorder_ms: int,
) -> None:
    """Evaluate new orders with an `order_ms`. All arrivals and heartbeats advance the watermark."""
    message = col("fixlog_message")
    is_eligible = isnotnull("ms")
    events = envelopes.withColumn("ms", when(_is_new_order(), order_ms)).select(
        "record_id",
        "arrived_at",
        "ms",
        when(is_eligible, fix.decode_symbol(message)).alias("symbol"),
        when(is_eligible, fix.decode_quantity(message)).alias("quantity"),
        when(is_eligible, fix.decode_notional(message)).alias("notional"),
        unix_millis("arrived_at").alias("clock_ms"),
    )
    events = events.unionByName(
        job.heartbeats().toDF("clock_ms"), allowMissingColumns=True
    )
    evaluator = _TickAlertEvaluator(job, rule, disorder_ms)
    job.offer("late_orders", evaluator.late.read)
    job.for_each_batch("alerts", events, evaluator.apply, evaluator.alerts.read)


def _start_order_alerts(
    job: LiveJob, envelopes: DataFrame, time_col: Column, rule: AlertRule
) -> None:
    orders = new_orders(envelopes, "quantity", "arrived_at", timed=False)
    evaluator = _OrderAlertEvaluator(job, rule)
    timestamped_orders = orders.withColumn("ms", unix_millis(time_col))
    job.for_each_batch(
        "alerts", timestamped_orders, evaluator.apply, evaluator.alerts.read
    )


def decode_and_alert(
    envelopes: DataFrame,
    target: str,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    disorder_ms: int = BUFFER_MS,
    flush_ms: int = FLUSH_MS,
) -> LiveJob:
    """Start the main streaming job: append every message to `decoded` and breaches to `alerts`.

    Windows use `arrived_at`, so clock skew on the logging hosts has no effect. An order is
    evaluated once any message or heartbeat is more than `disorder_ms` newer. An order read after
    that point is evaluated immediately and counts in later frames. It is also written to
    `late_orders`, because its own frame may be partly evicted and frames already evaluated missed it.
    """
    job = decode_stream(envelopes, target, flush_ms=flush_ms)
    _start_tick_alerts(job, envelopes, unix_millis("arrived_at"), rule, disorder_ms)
    return job


def event_time_alerts(
    envelopes: DataFrame,
    target: str,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    max_lag_ms: int = LATE_THRESHOLD_MS,
    flush_ms: int = FLUSH_MS,
) -> LiveJob:
    """Evaluate an arrival-ordered stream by log time and append breaches to `alerts`.

    Orders that arrive more than `max_lag_ms` from their log time, or have none, go to `set_aside`
    as `late`, `early` or `untimed`. The check is per row, so it is independent of batch boundaries.
    Orders read out of arrival order are handled as in `decode_and_alert`.
    """
    job = LiveJob(envelopes.sparkSession, target, flush_ms)
    lag_ms = col("lag_ms")
    lag_df = envelopes.withColumn("lag_ms", unix_millis("arrived_at") - log_ms())
    on_time = (F.abs(lag_ms) <= max_lag_ms).eqNullSafe(True)
    order_ms = when(on_time, unix_millis("arrived_at") - lag_ms)
    _start_tick_alerts(job, lag_df, order_ms, rule, disorder_ms=max_lag_ms + BUFFER_MS)

    reason = (
        when(lag_ms.isNull(), "untimed").when(lag_ms > 0, "late").otherwise("early")
    )
    job.append(
        "set_aside",
        lag_df.filter(_is_new_order() & ~on_time).withColumn("reason", reason),
    )
    return job


def alerts_on_arrival(
    records: DataFrame,
    target: str,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    flush_ms: int = FLUSH_MS,
) -> LiveJob:
    """Append deduplicated JSON records to `decoded`, and each breach immediately to `alerts`.

    An order's frame ends at the order itself, sorted by `arrived_at` and then `record_id`, so alerts
    are never delayed and reading a backlog in one batch gives the same alerts as reading it live.
    """
    job = decode_records_once(records, target, rule.window_ms, flush_ms)
    _start_order_alerts(job, parse_records(records), col("arrived_at"), rule)
    return job


def wall_clock_alerts(
    envelopes: DataFrame,
    target: str,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    flush_ms: int = FLUSH_MS,
) -> LiveJob:
    """Append breaches to `alerts` in the same micro-batch that reads the order.

    Windows use processing time. All orders in a micro-batch get its start time, which Spark stores
    in the checkpoint, so a batch replayed after a failure produces the same alerts. Within
    a batch, an order's frame excludes orders that arrived after it.
    """
    job = LiveJob(envelopes.sparkSession, target, flush_ms)
    _start_order_alerts(job, envelopes, current_timestamp(), rule)
    return job
