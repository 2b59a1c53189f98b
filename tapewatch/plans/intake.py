"""Ingestion, decoding and data quality queries for FIX logs and delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tapewatch.functions.text import LOG_FILE_GLOB
from tapewatch.incremental.archive import MessageArchive
from tapewatch.operators import decode, delivery, messages, recovery, sessions, symbols
from tapewatch.operators.envelopes import parse_records
from tapewatch.operators.rows import repartition_if_small
from tapewatch.schemas import ENVELOPE_FIELDS
from tapewatch.sources import tables
from tapewatch.sources.storage import output_folder, write_table, write_with_quarantine


def decode_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Decode stored envelopes into typed columns and write them to `decoded`."""
    decoded = decode.decode_messages(
        repartition_if_small(tables.envelopes(spark, data_dir)), keep=["record_id"]
    )
    return write_table(decoded, f"{output_folder(spark, target)}/decoded")


def read_shipped_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load JSON with long or short field names into `envelopes`, quarantining malformed records."""
    records = (
        tables.shipped_records(spark, data_dir)
        .select("record_id", "payload")
        .distinct()
    )
    is_malformed = col("status") == "malformed"
    parsed = parse_records(records).withColumn(
        "payload", when(is_malformed, col("payload"))
    )
    stored = write_with_quarantine(
        parsed, f"{output_folder(spark, target)}/envelopes", is_malformed
    )
    return stored.select("record_id", "status", *ENVELOPE_FIELDS)


def load_symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticker list and count its entries."""
    return symbols.symbol_universe(tables.symbol_lines(spark, data_dir))


def log_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the log folders with their size, sessions, time range and ordering."""
    return delivery.log_file_inventory(tables.log_lines(spark, data_dir))


def validate_log_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse log lines into `envelopes`; quarantine invalid lines and return them with a reason."""
    is_invalid = col("reason").isNotNull()
    validated = delivery.validate_log_lines(
        tables.log_lines(spark, data_dir, LOG_FILE_GLOB)
    )
    validated = validated.withColumn("log_line", when(is_invalid, col("log_line")))
    stored = write_with_quarantine(
        validated, f"{output_folder(spark, target)}/envelopes", is_invalid
    )
    quarantined = stored.filter(col("outcome") == "quarantine")
    return quarantined.select("line_id", "host", "file_name", "line_no", "reason")


def recover_log_entries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write intact and repaired log entries to `envelopes` and return them."""
    entries = recovery.recover_entries(
        repartition_if_small(tables.log_lines(spark, data_dir, LOG_FILE_GLOB))
    )
    path = f"{output_folder(spark, target)}/envelopes"
    clean = write_with_quarantine(entries, path, isnotnull("reason")).filter(
        "outcome = 'clean'"
    )
    return clean.select("line_id", "entry_no", *ENVELOPE_FIELDS, "repaired")


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message into tag/value rows so that any tag can be queried."""
    return messages.explode_message_fields(
        repartition_if_small(tables.envelopes(spark, data_dir))
    )


def validate_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate framing, length and required tags; write to `messages`, quarantining failures."""
    validated = messages.validate_messages(
        repartition_if_small(tables.envelopes(spark, data_dir))
    )
    path = f"{output_folder(spark, target)}/messages"
    stored = write_with_quarantine(validated, path, col("status") != "ok")
    return stored.select(
        "record_id", "status", "declared_length", "actual_length", "missing_tags"
    )


def message_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tag layouts of each message type to detect schema drift."""
    return messages.message_layout_census(tables.envelopes(spark, data_dir))


def decode_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in each decoded field, distinguishing missing tags from invalid values."""
    return messages.decode_failure_profile(tables.envelopes(spark, data_dir))


def reconcile_logs_with_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile log files with the stream to find missing, extra and duplicate records."""
    lines = tables.log_lines(spark, data_dir, LOG_FILE_GLOB)
    return delivery.reconcile_logs_with_stream(lines, tables.envelopes(spark, data_dir))


def backfill_message_archive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the stream, then JSON records, then log files into `archive`, without duplicates."""
    archive = MessageArchive(spark, f"{output_folder(spark, target)}/archive")
    archive.merge_envelopes(tables.envelopes(spark, data_dir))
    archive.merge_records(tables.shipped_records(spark, data_dir))
    archive.merge_lines(tables.log_lines(spark, data_dir, LOG_FILE_GLOB))
    return archive.read()


def delivery_lag_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure log-to-stream delivery latency per host and hour."""
    return delivery.delivery_lag_by_host(tables.envelopes(spark, data_dir))


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session: start, end, message count, rate, bytes and mean message size."""
    return sessions.session_stats(tables.envelopes(spark, data_dir))


def session_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each session's peak message rate per second and per minute, for capacity planning."""
    return sessions.session_peak_rate(tables.envelopes(spark, data_dir))


def sequence_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, duplicates, decreases and resets in each sender's sequence numbers."""
    return sessions.sequence_breaks(tables.envelopes(spark, data_dir))


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match messages to the run that produced them and check them against its settings."""
    runs = tables.session_runs(spark, data_dir)
    return sessions.run_audit(runs, tables.envelopes(spark, data_dir))


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each resent message is an unmodified copy of an original."""
    return sessions.resend_audit(tables.envelopes(spark, data_dir))


def sink_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sink's hourly record count, bytes, errors and peak per-second rate."""
    return delivery.sink_throughput(tables.shipped_records(spark, data_dir))
