"""Readers for the tables in a data directory, each stored at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapewatch import schemas
from tapewatch.functions.text import matches_glob
from tapewatch.sources.storage import file_stream_reader

SCHEMAS = {
    "fix_envelopes": schemas.DELIVERED_ENVELOPES,
    "shipped_records": schemas.SHIPPED_RECORDS,
    "fix_log_lines": schemas.LOG_LINES,
    "order_tickets": schemas.ORDER_TICKETS,
    "session_runs": schemas.SESSION_RUNS,
    "symbol_lines": schemas.SYMBOL_LINES,
    "shipper_flows": schemas.SHIPPER_FLOWS,
}


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def as_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in no particular order; see `sources.replay` for ordered replay."""
    # The braces make the path a glob, so the table can be either a single file or a directory.
    return (
        file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered envelopes (log lines split into fields), including redeliveries."""
    return _read(spark, data_dir, "fix_envelopes")


def shipped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered JSON records, unparsed."""
    return _read(spark, data_dir, "shipped_records")


def log_lines(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Read the hosts' log lines, optionally filtered to file names matching the glob `pattern`."""
    lines = _read(spark, data_dir, "fix_log_lines")
    return (
        lines
        if pattern is None
        else lines.filter(matches_glob(col("file_name"), pattern))
    )


def order_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed orders that have not been written as FIX logs."""
    return _read(spark, data_dir, "order_tickets")


def session_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the launch settings of the processes that write logs."""
    return _read(spark, data_dir, "session_runs")


def symbol_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the ticker list CSV."""
    return _read(spark, data_dir, "symbol_lines")


def shipper_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log shipping configuration: source files, destinations and formats."""
    return _read(spark, data_dir, "shipper_flows")
