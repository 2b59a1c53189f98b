"""Batch jobs that write or read log directories. Rerunning a job overwrites its output."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
)

from tapewatch.functions.layouts import MESSAGE_OVERHEAD
from tapewatch.functions.text import LOG_FILE_GLOB
from tapewatch.functions.times import format_log_time
from tapewatch.operators import encode
from tapewatch.operators.alerts import (
    DEFAULT_ALERT_RULE,
    AlertRule,
    select_decoded_orders,
    gross_notional_alerts,
)
from tapewatch.operators.decode import decode_messages
from tapewatch.operators.envelopes import deduplicate_messages, log_line, split_log_line
from tapewatch.operators.generate import validate_runs, generate_synthetic_orders
from tapewatch.operators.rows import block_filter_pushdown
from tapewatch.operators.sessions import (
    session_summary_columns,
    validate_session_envelopes,
    session_log_lines,
)
from tapewatch.operators.symbols import listed_tickers
from tapewatch.schemas import ENVELOPE_FIELDS
from tapewatch.sources.logs import log_file_name, scan_log_files, sink_log_files
from tapewatch.sources.named_files import write_named_files
from tapewatch.sources.records import scan_envelope_json, sink_json_records
from tapewatch.sources.storage import materialize, write_table

log = logging.getLogger(__name__)


def _render_log_lines(legs: DataFrame) -> DataFrame:
    return encode.render_legs(legs).withColumn("log_line", log_line())


def _with_session_and_file_name(orders: DataFrame, label: Column) -> DataFrame:
    """Add the session identity and a log file name derived from `label` to each order."""
    return encode.add_session_identity(orders).withColumn(
        "file_name", log_file_name(label)
    )


def _write_logs(orders: DataFrame, target: str) -> DataFrame:
    legs = encode.explode_order_legs(orders)
    return write_named_files(
        legs, target, ["sent_ms", "seq", "leg"], render=_render_log_lines
    )


def _run_label() -> Column:
    start_time = replace(format_log_time(col("started_ms")), lit(":"), lit(""))
    return concat_ws("-", start_time, "run_id")


def _build_run_reports(orders: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compute each run's summary metrics from the line and character counts actually written."""
    runs = orders.groupBy("run_id", "pid", "host", "started_ms").agg(
        (F.min("order_ms") + encode.ENGINE_LATENCY_MS).alias("first_ms"),
        (
            F.max("order_ms")
            + 2 * encode.ENGINE_LATENCY_MS
            + encode.EXECUTION_LATENCY_MS
        ).alias("last_ms"),
    )
    empty_line = concat_ws(
        " ", format_log_time(col("first_ms")), "fixlog_session", lit("\n")
    )
    size = col("characters") + col("lines") * (MESSAGE_OVERHEAD - length(empty_line))
    metrics = session_summary_columns(
        col("first_ms"), col("last_ms"), col("lines"), size
    )
    files = _with_session_and_file_name(runs, _run_label()).join(manifest, "file_name")
    return files.select("run_id", "fixlog_session", *metrics)


def generate_logs(
    runs: DataFrame, symbol_lines: DataFrame, target: str, seed: int = 0
) -> DataFrame:
    """Generate synthetic FIX logs from run settings and return the underlying orders.

    Writes under `target`: `logs`, one per run; `orders`; `report`, each run's summary metrics
    and the number of tickers loaded; and `quarantine`, the runs with invalid settings.
    """
    tickers = listed_tickers(symbol_lines)
    ticker_count = tickers.count()
    log.info("The ticker list has %d entries", ticker_count)

    validated_runs = validate_runs(runs, ticker_count)
    write_table(validated_runs.filter(isnotnull("reason")), f"{target}/quarantine")
    orders = generate_synthetic_orders(
        validated_runs.filter(isnull("reason")), tickers, ticker_count, seed
    )
    orders = write_table(orders, f"{target}/orders")

    report = _build_run_reports(
        orders, _write_logs(_with_session_and_file_name(orders, _run_label()), target)
    )
    write_table(
        report.withColumn("tickers_loaded", lit(ticker_count)), f"{target}/report"
    )
    return orders


def export_orders(tickets: DataFrame, target: str, reject_rate: int = 0) -> DataFrame:
    """Write an order table as FIX logs, and return their envelopes with `order_id` and `leg`.

    Writes under `target`: `logs`, one per session, and `quarantine`, tickets that can't be encoded.
    """
    write_table(encode.filter_invalid_tickets(tickets), f"{target}/quarantine")
    orders = materialize(encode.prepare_orders(tickets, reject_rate))
    _write_logs(_with_session_and_file_name(orders, col("fixlog_session")), target)
    return encode.render_legs(encode.explode_order_legs(orders)).select(
        "order_id", "leg", *ENVELOPE_FIELDS
    )


def rebuild_logs(envelopes: DataFrame, target: str) -> DataFrame:
    """Rebuild session logs from out-of-order, duplicated messages, and return the log lines.

    Writes under `target`: `logs`, one per session, and `quarantine`, messages that fail validation.
    """
    validated = materialize(validate_session_envelopes(deduplicate_messages(envelopes)))
    write_table(
        validated.filter(isnotnull("reason")).drop("ms"), f"{target}/quarantine"
    )
    lines = materialize(session_log_lines(validated))
    sink_log_files(lines, target)
    return lines


def alerts_from_logs(
    spark: SparkSession,
    log_dir: str,
    target: str,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    pattern: str = LOG_FILE_GLOB,
) -> DataFrame:
    """Run the end-to-end pipeline on a directory of raw logs, and return the alerts.

    Writes under `target`, each derived from the previous stage: `records`, `decoded` and `alerts`.
    """
    lines = scan_log_files(spark, log_dir, pattern)
    sink_json_records(split_log_line(lines), f"{target}/records")
    envelopes = scan_envelope_json(spark, f"{target}/records")
    decoded = write_table(decode_messages(envelopes), f"{target}/decoded")
    return write_table(
        gross_notional_alerts(select_decoded_orders(decoded), rule), f"{target}/alerts"
    )


def alerts_from_orders(
    tickets: DataFrame,
    target: str,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    reject_rate: int = 0,
) -> DataFrame:
    """Return the alerts that orders would raise once logged, even with unusual symbols or amounts.

    Writes under `target`: `alerts`, and `quarantine`, tickets that can't be encoded.
    """
    write_table(encode.filter_invalid_tickets(tickets), f"{target}/quarantine")
    legs = encode.explode_order_legs(encode.prepare_orders(tickets, reject_rate))
    lines = _render_log_lines(legs).select("log_line")
    decoded = decode_messages(
        block_filter_pushdown(split_log_line(lines).select(*ENVELOPE_FIELDS))
    )
    return write_table(
        gross_notional_alerts(select_decoded_orders(decoded), rule), f"{target}/alerts"
    )
