"""FIX exports: synthetic logs, logs of real orders, rebuilt logs and wire-format messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tapewatch import jobs
from tapewatch.operators.encode import add_session_identity
from tapewatch.operators.rows import repartition_if_small
from tapewatch.operators.wire import wire_messages
from tapewatch.sources import tables
from tapewatch.sources.storage import output_folder, write_with_quarantine

REJECT_RATE = 10


def generate_session_logs(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Generate synthetic logs from run settings and the ticker list, and return their orders."""
    runs = tables.session_runs(spark, data_dir)
    symbol_lines = tables.symbol_lines(spark, data_dir)
    orders = jobs.generate_logs(runs, symbol_lines, output_folder(spark, target), seed)
    detail_cols = ("symbol", "quantity", "price", "side_code", "rejected")
    return add_session_identity(orders).select(
        "run_id", "seq", "fixlog_session", "order_ms", *detail_cols
    )


def export_orders_to_logs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    reject_rate: int = REJECT_RATE,
) -> DataFrame:
    """Write the order table as session logs, following each order with a fill or business reject."""
    tickets = tables.order_tickets(spark, data_dir)
    return jobs.export_orders(tickets, output_folder(spark, target), reject_rate)


def rebuild_session_logs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild one time-ordered log per session from out-of-order and duplicate deliveries."""
    return jobs.rebuild_logs(
        tables.envelopes(spark, data_dir), output_folder(spark, target)
    )


def export_wire_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write messages to `wire` in FIX wire format, quarantining those that fail conversion."""
    is_invalid = col("reason").isNotNull()
    messages = tables.envelopes(spark, data_dir).select("record_id", "fixlog_message")
    quarantined_message = when(is_invalid, col("fixlog_message"))
    converted = wire_messages(repartition_if_small(messages)).withColumn(
        "fixlog_message", quarantined_message
    )
    written_rows = write_with_quarantine(
        converted, f"{output_folder(spark, target)}/wire", is_invalid
    )
    valid_rows = written_rows.filter(col("outcome") == "clean")
    return valid_rows.select("record_id", "body_length", "checksum", "wire_message")
