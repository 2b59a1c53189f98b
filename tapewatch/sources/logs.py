"""Readers and writers for text log directories, and a reader for the ticker file."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from tapewatch.functions.text import LOG_FILE_GLOB, LOG_PREFIX, safe_file_name
from tapewatch.operators.ordered import add_row_numbers
from tapewatch.session import listing_settings, temporary_settings
from tapewatch.sources.exact_text import read_exact_lines
from tapewatch.sources.named_files import write_named_files
from tapewatch.sources.storage import file_stream_reader, write_files


def _reader_options(pattern: str) -> dict[str, str]:
    return {
        "pathGlobFilter": re.sub(r"[\\\[\]{}]", r"\\\g<0>", pattern),
        "recursiveFileLookup": "true",
        # Log file names include their start time. Hadoop's default local file system fails on the
        # colons during checksum file lookup; RawLocalFileSystem skips that lookup.
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def _with_file_name(text_df: DataFrame, exact: bool = False) -> DataFrame:
    # Spark reports the name URI-encoded. Escape "+" so that url_decode does not turn it into a space.
    escaped = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    file_name = url_decode(escaped).alias("file_name")
    lines = (
        read_exact_lines(text_df, file_name)
        if exact
        else text_df.select("value", file_name)
    )
    return lines.select("file_name", col("value").alias("log_line"))


def scan_log_files(
    spark: SparkSession, log_dir: str, pattern: str = LOG_FILE_GLOB
) -> DataFrame:
    """Recursively read the matching files in `log_dir` as rows of `file_name` and `log_line`."""
    with temporary_settings(spark, listing_settings(spark)):
        return _with_file_name(
            spark.read.options(**_reader_options(pattern)).text(log_dir)
        )


def watch_log_files(
    spark: SparkSession, log_dir: str, pattern: str = LOG_FILE_GLOB, exact: bool = False
) -> DataFrame:
    """Stream the same rows as `scan_log_files`, reading each file once when it appears.

    Files must be complete on arrival; see `sources.tail` for files still being appended to. A
    leading byte order mark is preserved in a file's first line only if `exact` is set.
    """
    with temporary_settings(spark, listing_settings(spark)):
        text_df = (
            file_stream_reader(spark).options(**_reader_options(pattern)).text(log_dir)
        )
        return _with_file_name(text_df, exact)


def scan_symbol_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the ticker list CSV as rows of `line_no` and `csv_line`."""
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").alias("csv_line"),
    )
    numbered_df = add_row_numbers(
        lines, [], ["file_path", "file_block_start", "place"], "line_no"
    )
    return numbered_df.select("line_no", "csv_line")


def log_file_name(label: Column) -> Column:
    """Build the file name `fix.log.<label>`, sanitized for any file system."""
    return safe_file_name(concat(lit(LOG_PREFIX), label))


def sink_log_files(lines: DataFrame, target: str) -> str:
    """Write one log file per `fixlog_session`, sorted by `line_no`, and return the directory."""
    file_name = log_file_name(col("fixlog_session"))
    output_df = lines.select(file_name.alias("file_name"), "line_no", "log_line")
    write_named_files(output_df, target, ["line_no"])
    return f"{target}/logs"


def sink_raw_lines(lines: DataFrame, path: str) -> None:
    """Overwrite `path` with text files containing every `log_line` verbatim."""
    write_files(lines.select("log_line"), path, file_format="text")


def scan_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every `log_line` verbatim from a raw line archive."""
    return read_exact_lines(spark.read.text(path)).select(
        col("value").alias("log_line")
    )
