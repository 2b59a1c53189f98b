"""Queries for gross notional alerts on historical data, rule variants and alert analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewatch import jobs
from tapewatch.functions.text import LOG_FILE_GLOB
from tapewatch.incremental.alert_table import AlertTable
from tapewatch.operators import alert_analysis, alerts, debounce, pretrade
from tapewatch.operators.alerts import DEFAULT_ALERT_RULE, AlertRule
from tapewatch.sources import tables
from tapewatch.sources.replay import restore_log_folders
from tapewatch.sources.storage import output_folder, write_table


def gross_notional_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> DataFrame:
    """Alert when a symbol's gross order notional breaches `rule`, windowed by log time.

    The default limit is one billion within a minute.
    """
    orders = alerts.new_orders(tables.envelopes(spark, data_dir), "quantity")
    alerts_df = alerts.gross_notional_alerts(orders, rule)
    return write_table(alerts_df, f"{output_folder(spark, target)}/alerts")


def rolling_symbol_totals(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Add per-symbol totals over the trailing window (one minute by default) to each new order."""
    return alerts.rolling_symbol_totals(
        tables.envelopes(spark, data_dir), rule.window_ms
    )


def logs_to_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> DataFrame:
    """Run the end-to-end pipeline on stored log directories: ship as JSON, decode and alert."""
    log_dir = restore_log_folders(tables.log_lines(spark, data_dir, LOG_FILE_GLOB))
    return jobs.alerts_from_logs(spark, log_dir, output_folder(spark, target), rule)


def orders_to_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> DataFrame:
    """Encode and decode the order table, then apply the alert rule."""
    tickets = tables.order_tickets(spark, data_dir)
    return jobs.alerts_from_orders(tickets, output_folder(spark, target), rule)


def incremental_alert_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> DataFrame:
    """Load unprocessed deliveries into the alert table in daily batches, updating past alerts."""
    table = AlertTable(spark, output_folder(spark, target), rule)
    table.refresh(tables.envelopes(spark, data_dir))
    return table.read()


def net_notional_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Alert when net notional (buys minus sells) breaches `rule`.

    The default limit is one billion within a minute.
    """
    return alerts.net_notional_alerts(tables.envelopes(spark, data_dir), rule)


def debounced_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Emit at most one alert per symbol per minute, and count the suppressed alerts."""
    return debounce.debounced_alerts(tables.envelopes(spark, data_dir), rule)


def pretrade_limit_check(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Block tickets that would breach the limit, counting only accepted tickets toward it."""
    return pretrade.pretrade_limit_check(tables.order_tickets(spark, data_dir), rule)


def alert_episodes(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Sessionize per-order alerts into episodes for each symbol."""
    return alert_analysis.group_alert_episodes(tables.envelopes(spark, data_dir), rule)


def peak_exposure_contributors(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Return the sessions whose orders contributed to each symbol's largest alert of the day."""
    return alert_analysis.peak_exposure_contributors(
        tables.envelopes(spark, data_dir), rule
    )


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that other windows and thresholds would have raised."""
    return alert_analysis.backtest_alert_thresholds(tables.envelopes(spark, data_dir))


def alert_restatement(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Find live alerts that were falsely raised or missed due to late or duplicate delivery."""
    return alert_analysis.restate_alerts(tables.envelopes(spark, data_dir), rule)


def linked_alert_sessions(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Group sessions that alert in the same symbol and minute into investigation cases."""
    return alert_analysis.group_linked_sessions(tables.envelopes(spark, data_dir), rule)
