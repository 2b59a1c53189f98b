"""Order, session and symbol monitors for a stream of envelopes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    inline,
    session_window,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tapewatch.functions import fix
from tapewatch.functions.layouts import (
    FILL,
    LOGOUT,
    NEW_ORDER,
    ORDER_AND_REPLY_TYPES,
    REJECT,
)
from tapewatch.functions.numbers import sum_amounts
from tapewatch.functions.times import MINUTE_MS, SECOND_MS, utc_date
from tapewatch.operators.decode import read_messages
from tapewatch.operators.delivery import LATE_THRESHOLD_MS
from tapewatch.operators.orders import is_order
from tapewatch.schemas import TOTAL
from tapewatch.sources.batch_tables import KeyedTable
from tapewatch.streaming.job import FLUSH_MS, LiveJob, is_on_time

_DASHBOARD_SCHEMA = (
    "symbol string, window_start timestamp, new_orders bigint, fills bigint, rejects bigint, "
    f"ordered_notional {TOTAL}, filled_notional {TOTAL}, log_date date"
)
_WINDOW_KEYS = ["symbol", "window_start", "log_date"]


def _format_duration(ms: int) -> str:
    return f"{ms} milliseconds"


def unanswered_orders(
    envelopes: DataFrame,
    target: str,
    timeout_ms: int = 5 * SECOND_MS,
    max_lag_ms: int = LATE_THRESHOLD_MS,
    flush_ms: int = FLUSH_MS,
) -> LiveJob:
    """Append orders with no fill or reject within `timeout_ms` to `timeouts`.

    Only on-time messages are included. A stream-stream join would pair every duplicate of an
    order with every duplicate of its reply, so messages are aggregated instead: per millisecond,
    then into windows of twice the timeout. An order in a window's first half is answered if and only
    if that half's last reply is not before it, or the second half's first reply is within the timeout.
    """
    job = LiveJob(envelopes.sparkSession, target, flush_ms)
    keys = ["fixlog_session", "client_order_id"]
    messages = read_messages(
        envelopes,
        "type",
        "notional",
        "arrived_ms",
        types=ORDER_AND_REPLY_TYPES,
        required=keys,
        distinct=False,
    ).filter(is_on_time(max_lag_ms))
    per_ms_df = (
        job.with_event_time(messages, disorder_ms=2 * max_lag_ms)
        .groupBy(*keys, "event_time")
        .agg(
            bool_or(is_order()).alias("ordered"),
            bool_or(~is_order()).alias("replied"),
            F.max(when(is_order(), col("notional"))).alias("notional"),
        )
    )
    ms, has_reply = col("ms"), col("replied")
    in_first_half = ms < unix_millis("window.start") + timeout_ms
    window = F.window(
        "event_time", _format_duration(2 * timeout_ms), _format_duration(timeout_ms)
    )
    order = when(col("ordered") & in_first_half, struct("ms", "notional"))
    is_answered = (col("last_early_reply") >= ms) | (
        col("first_late_reply") <= ms + timeout_ms
    )
    timeouts = (
        per_ms_df.select("*", window, unix_millis("event_time").alias("ms"))
        .drop("event_time")
        .filter(in_first_half | has_reply)
        .groupBy(*keys, "window")
        .agg(
            # At most one entry per millisecond of the timeout.
            collect_list(order).alias("orders"),
            F.max(when(has_reply & in_first_half, ms)).alias("last_early_reply"),
            F.min(when(has_reply & ~in_first_half, ms)).alias("first_late_reply"),
        )
        .select(*keys, "last_early_reply", "first_late_reply", inline("orders"))
        .filter(~is_answered.eqNullSafe(True))
        .select(*keys, timestamp_millis(ms).alias("order_time"), "notional")
    )
    job.append("timeouts", timeouts)
    return job


def session_activity(
    envelopes: DataFrame,
    target: str,
    silence_ms: int = 30 * SECOND_MS,
    max_lag_ms: int = LATE_THRESHOLD_MS,
    flush_ms: int = FLUSH_MS,
) -> LiveJob:
    """Append an activity summary to `stretches` whenever a session is idle for over `silence_ms`.

    Only on-time messages are included. Each task merges its rows into session windows before the
    shuffle, so a busy session shuffles only one row per task.
    """
    job = LiveJob(envelopes.sparkSession, target, flush_ms)
    messages = read_messages(
        envelopes,
        "size",
        "arrived_ms",
        required=["fixlog_session"],
        distinct=False,
        logout=fix.tag_equals(col("fixlog_message"), 35, LOGOUT),
    ).filter(is_on_time(max_lag_ms))
    session_windows = (
        job.with_event_time(messages, disorder_ms=2 * max_lag_ms)
        .groupBy(
            "fixlog_session", session_window("event_time", _format_duration(silence_ms))
        )
        .agg(
            timestamp_millis(F.min("ms")).alias("start_time"),
            timestamp_millis(F.max("ms")).alias("end_time"),
            count("size").alias("total_msgs"),
            F.sum("size").alias("total_bytes"),
            bool_or("logout").alias("logged_out"),
        )
    )
    job.append(
        "stretches",
        session_windows.filter(col("total_msgs") > 0).drop("session_window"),
    )
    return job


def _open_dashboard_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _DASHBOARD_SCHEMA, _WINDOW_KEYS)


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Read the current `windows` table written by `symbol_dashboard`, for display."""
    return _open_dashboard_table(spark, path).read().drop("log_date")


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*_WINDOW_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("new_orders", "fills", "rejects")),
        *(
            sum_amounts(name).alias(name)
            for name in ("ordered_notional", "filled_notional")
        ),
    )


def symbol_dashboard(
    envelopes: DataFrame,
    target: str,
    window_ms: int = 5 * MINUTE_MS,
    slide_ms: int = MINUTE_MS,
    max_lag_ms: int | None = None,
    flush_ms: int = FLUSH_MS,
) -> LiveJob:
    """Maintain per-symbol sliding window totals in `windows`, upserting those that change.

    The query is stateless: each batch adds its sums to the stored windows of the affected dates,
    so late rows are not dropped. If `max_lag_ms` is set, only on-time messages are included.
    """
    job = LiveJob(envelopes.sparkSession, target, flush_ms)
    fields = ("type", "symbol", "notional", "arrived_ms")
    messages = read_messages(
        envelopes, *fields, types=ORDER_AND_REPLY_TYPES, distinct=False
    )
    if max_lag_ms is not None:
        messages = messages.filter(is_on_time(max_lag_ms))
    message_type = col("type")
    notional = col("notional")
    window = F.window(
        timestamp_millis("ms"), _format_duration(window_ms), _format_duration(slide_ms)
    )
    changes = messages.select("*", window).select(
        "symbol",
        col("window.start").alias("window_start"),
        utc_date(unix_millis("window.start")).alias("log_date"),
        (message_type == NEW_ORDER).cast("int").alias("new_orders"),
        (message_type == FILL).cast("int").alias("fills"),
        (message_type == REJECT).cast("int").alias("rejects"),
        when(message_type == NEW_ORDER, notional).alias("ordered_notional"),
        when(message_type == FILL, notional).alias("filled_notional"),
    )
    path = job.path("windows")
    merge = partial(
        _open_dashboard_table(job.spark, path).merge, combine=_aggregate_windows
    )
    job.for_each_batch(
        "windows", changes, merge, partial(read_dashboard, job.spark, path)
    )
    return job
