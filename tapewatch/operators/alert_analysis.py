"""Gross notional alert analysis: episodes, attribution, backtesting and restatement."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    min_by,
    struct,
    timestamp_millis,
    when,
)

from tapewatch.functions.numbers import sum_amounts, zero_if_null
from tapewatch.functions.times import MINUTE_MS, floor_to_interval, utc_date
from tapewatch.operators.alerts import (
    DEFAULT_ALERT_RULE,
    AlertRule,
    find_breaching_ticks,
    new_orders,
    trailing_notional,
)
from tapewatch.operators.frames import TrailingSum, aggregate_ticks, add_trailing_sums
from tapewatch.operators.graphs import connected_components
from tapewatch.operators.rows import join_null_safe, alias_columns
from tapewatch.operators.skew import salted_join
from tapewatch.sources.storage import materialize

BACKTEST_WINDOWS_MS = (10_000, 60_000, 300_000)
BACKTEST_THRESHOLDS = (
    250_000_000,
    500_000_000,
    1_000_000_000,
    2_000_000_000,
    5_000_000_000,
)


def _peak_aggregate() -> Column:
    """Aggregate to the peak `gross_notional` and its `earliness` (negated time of first peak)."""
    return F.max(struct("gross_notional", (-col("ms")).alias("earliness")))


def group_alert_episodes(
    envelopes: DataFrame,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    max_gap_ms: int = MINUTE_MS,
) -> DataFrame:
    """Group each symbol's alerts into episodes separated by gaps longer than `max_gap_ms`.

    Alerts in the same `max_gap_ms` interval always share an episode, so they are pre-aggregated
    to one row per interval. Each symbol's window then scales with time span, not alert volume.
    """
    intervals = (
        find_breaching_ticks(new_orders(envelopes), rule)
        .groupBy("symbol", floor_to_interval(col("ms"), max_gap_ms).alias("interval"))
        .agg(
            *alias_columns(
                first=F.min("ms"),
                last=F.max("ms"),
                alerts=F.sum("orders"),
                peak=_peak_aggregate(),
            )
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("interval")
    gap_ms = col("first") - lag("last").over(symbol_window)
    return (
        intervals.withColumn("silence", gap_ms)
        .withColumn(
            "episode", count_if(col("silence") > max_gap_ms).over(symbol_window)
        )
        .groupBy("symbol", "episode")
        .agg(
            timestamp_millis(F.min("first")).alias("start_time"),
            timestamp_millis(F.max("last")).alias("end_time"),
            F.sum("alerts").alias("alerts"),
            F.max("peak")["gross_notional"].alias("peak_notional"),
            timestamp_millis(-F.max("peak")["earliness"]).alias("peak_time"),
        )
        .drop("episode")
    )


def peak_exposure_contributors(
    envelopes: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Attribute each symbol's largest daily breach to the sessions with orders in its window."""
    ms = col("ms")
    peak_ms = col("peak_ms")
    window_ms = rule.window_ms
    orders = materialize(new_orders(envelopes, "fixlog_session"))
    # A trailing window spans two `window_ms` buckets, so the range join can be an equi-join.
    intervals = array(
        floor_to_interval(peak_ms, window_ms) - window_ms,
        floor_to_interval(peak_ms, window_ms),
    )
    peaks = (
        find_breaching_ticks(orders, rule)
        .groupBy("symbol", utc_date(ms))
        .agg(
            *alias_columns(
                peak_notional=_peak_aggregate()["gross_notional"],
                peak_ms=-_peak_aggregate()["earliness"],
            )
        )
        .select(
            "symbol", "peak_notional", "peak_ms", explode(intervals).alias("interval")
        )
    )
    bucketed_orders = orders.withColumn("interval", floor_to_interval(ms, window_ms))
    peak_time = timestamp_millis(peak_ms).alias("peak_time")
    return (
        salted_join(bucketed_orders, peaks, ["symbol", "interval"])
        .filter(ms.between(peak_ms - window_ms, peak_ms))
        .groupBy("symbol", peak_time, "fixlog_session", "peak_notional")
        .agg(*alias_columns(new_orders=count("*"), notional=sum_amounts("notional")))
        .withColumn("peak_share", col("notional").cast("double") / col("peak_notional"))
    )


def backtest_alert_thresholds(
    envelopes: DataFrame,
    windows_ms: Sequence[int] = BACKTEST_WINDOWS_MS,
    thresholds: Sequence[int] = BACKTEST_THRESHOLDS,
) -> DataFrame:
    """Count the alerts, symbols and symbol-minutes for each window and threshold combination.

    All combinations share one scan and one sort. Each stays a column until the final unpivot, so
    a combination with no alerts still produces a row.
    """
    rules = {
        f"alerts_{w}_{t}": AlertRule(w, t) for w, t in product(windows_ms, thresholds)
    }
    symbol_ticks = aggregate_ticks(
        new_orders(envelopes), ["symbol"], notional=F.sum("notional"), orders=count("*")
    )
    totals = add_trailing_sums(
        symbol_ticks,
        ["symbol"],
        **{f"over_{w}": TrailingSum("notional", w) for w in windows_ms},
    )

    def count_alerts(rule: AlertRule) -> Column:
        return F.sum(
            when(col(f"over_{rule.window_ms}") > rule.threshold, col("orders"))
        )

    def summarize_rule(name: str, rule: AlertRule) -> Column:
        return struct(
            lit(rule.window_ms).cast("bigint").alias("window_ms"),
            lit(rule.threshold).cast("bigint").alias("threshold"),
            zero_if_null(F.sum(name)).alias("alerts"),
            count(name).alias("symbols"),
            zero_if_null(F.sum(f"{name}_minutes")).alias("symbol_minutes"),
        )

    return (
        totals.groupBy("symbol", floor_to_interval(col("ms"), MINUTE_MS))
        .agg(*(count_alerts(rule).alias(name) for name, rule in rules.items()))
        .groupBy("symbol")
        .agg(
            *(F.sum(name).alias(name) for name in rules),
            *(count(name).alias(f"{name}_minutes") for name in rules),
        )
        .agg(
            array(*(summarize_rule(name, rule) for name, rule in rules.items())).alias(
                "outcomes"
            )
        )
        .select(inline("outcomes"))
    )


def restate_alerts(
    envelopes: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Reconcile the live job's alerts with alerts recomputed from deduplicated history.

    The live sum runs on arrival time over every delivery. The restated sum runs on log time
    over distinct messages. An alert is `confirmed` if both sums breach, a `false_alarm` if only
    the live sum does, and `missed` if only the restated sum does.
    """
    deliveries = materialize(new_orders(envelopes, "arrived_ms", "digest", timed=False))
    orders = materialize(
        deliveries.dropna(subset=["ms"])
        .groupBy("digest", "symbol", "ms", "notional")
        .agg(
            *alias_columns(
                record_id=F.min("record_id"),
                arrived_ms=min_by("arrived_ms", "record_id"),
            )
        )
    )

    def compute_trailing_sums(
        df: DataFrame, time_col: str, output_col: str
    ) -> DataFrame:
        totals = trailing_notional(df.withColumn("ms", col(time_col)), rule.window_ms)
        return totals.select("symbol", "ms", zero_if_null("gross_notional")).toDF(
            "symbol", time_col, output_col
        )

    live_sums = compute_trailing_sums(deliveries, "arrived_ms", "live_notional")
    joined = salted_join(orders, live_sums, ["symbol", "arrived_ms"])
    joined = join_null_safe(
        joined,
        compute_trailing_sums(orders, "ms", "restated_notional"),
        ["symbol", "ms"],
    )
    live_breach = col("live_notional") > rule.threshold
    restated_breach = col("restated_notional") > rule.threshold
    verdict = (
        when(live_breach & restated_breach, "confirmed")
        .when(live_breach, "false_alarm")
        .otherwise("missed")
    )
    return joined.filter(live_breach | restated_breach).select(
        "record_id",
        "symbol",
        "live_notional",
        "restated_notional",
        verdict.alias("verdict"),
    )


def group_linked_sessions(
    envelopes: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Group sessions into cases, linking those that alert in the same symbol and minute.

    Within a symbol-minute, each session is linked to the minimum session id instead of pairwise.
    This gives the same connected components with only one edge per session.
    """
    orders = materialize(
        new_orders(envelopes, "fixlog_session").dropna(subset=["symbol"])
    )
    alert_counts = materialize(
        salted_join(
            orders, find_breaching_ticks(orders, rule), ["symbol", "ms"], "left_semi"
        )
        .dropna(subset=["fixlog_session"])
        .groupBy(
            "symbol",
            floor_to_interval(col("ms"), MINUTE_MS).alias("minute"),
            "fixlog_session",
        )
        .agg(count("*").alias("alerts"))
    )
    hubs = alert_counts.groupBy("symbol", "minute").agg(
        F.min("fixlog_session").alias("hub")
    )
    edges = join_null_safe(alert_counts, hubs, ["symbol", "minute"]).select(
        "fixlog_session", "hub"
    )
    members = connected_components(edges).toDF("fixlog_session", "case_id")
    non_root_counts = members.groupBy("case_id").agg(count("*").alias("others"))
    sessions = (
        alert_counts.groupBy("fixlog_session")
        .agg(F.sum("alerts").alias("alerts"))
        .join(members, "fixlog_session", "left")
        .withColumn("case_id", coalesce("case_id", "fixlog_session"))
    )
    return join_null_safe(sessions, non_root_counts, ["case_id"], "left").select(
        "fixlog_session",
        "alerts",
        "case_id",
        (zero_if_null("others") + 1).alias("case_sessions"),
    )
