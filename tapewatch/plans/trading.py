"""Queries for orders, fills, positions, market data and trade surveillance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators import closing, market, orders, surveillance, symbols, trades
from tapewatch.sources import tables
from tapewatch.sources.storage import materialize, output_folder, write_table


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new order to its fill or reject and return its outcome and response time."""
    return orders.order_lifecycle(tables.envelopes(spark, data_dir))


def reply_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fills and rejects that have no matching order or are inconsistent with their order."""
    return orders.reply_exceptions(tables.envelopes(spark, data_dir))


def broker_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each broker's fills, rejects, unanswered orders and response times per day."""
    return orders.broker_service_levels(tables.envelopes(spark, data_dir))


def open_order_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's peak concurrent open order count and notional."""
    return orders.open_order_exposure(tables.envelopes(spark, data_dir))


def order_replace_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each replace or cancel request back to its root order."""
    return orders.order_replace_chains(tables.envelopes(spark, data_dir))


def execution_report_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract identifiers and amounts from execution reports into the `trades` table."""
    reports = trades.execution_reports(tables.envelopes(spark, data_dir))
    return write_table(reports, f"{output_folder(spark, target)}/trades")


def running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running position and cash balance per session and symbol after each fill."""
    return trades.running_positions(tables.envelopes(spark, data_dir))


def fifo_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute FIFO realized P&L and open inventory per session and symbol."""
    return trades.fifo_realized_pnl(tables.envelopes(spark, data_dir))


def end_of_day_close(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write `closing_prices`, then each session's daily positions and P&L to `statements`."""
    target = output_folder(spark, target)
    flows = materialize(closing.daily_flows(tables.envelopes(spark, data_dir)))
    prices = write_table(closing.closing_prices(flows), f"{target}/closing_prices")
    return write_table(closing.daily_statements(flows, prices), f"{target}/statements")


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute price bars with volume and VWAP."""
    return market.minute_bars(tables.envelopes(spark, data_dir))


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily ordered, filled and rejected notional by symbol, by sector and overall."""
    envelopes = tables.envelopes(spark, data_dir)
    return market.sector_rollup(envelopes, tables.symbol_lines(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unlisted or unparseable order symbols, and listed tickers that never trade."""
    envelopes = tables.envelopes(spark, data_dir)
    return symbols.symbol_coverage(envelopes, tables.symbol_lines(spark, data_dir))


def top_symbols_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten symbols by gross order notional in each hour."""
    return market.top_symbols_by_hour(tables.envelopes(spark, data_dir))


def reject_storm_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when rejects exceed 20% of a session's replies in the trailing minute."""
    return surveillance.reject_storm_alerts(tables.envelopes(spark, data_dir))


def off_market_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new orders priced more than 10% away from their symbol's last fill."""
    return surveillance.off_market_orders(tables.envelopes(spark, data_dir))


def self_cross_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible wash trades: matching buys and sells in one session within five seconds."""
    return surveillance.self_cross_fills(tables.envelopes(spark, data_dir))


def order_to_trade_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's daily ratio of orders, replaces and cancels to fills."""
    return surveillance.order_to_trade_ratios(tables.envelopes(spark, data_dir))


def double_booked_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tickets with the same session and order terms within one second."""
    return surveillance.double_booked_tickets(tables.order_tickets(spark, data_dir))
