"""Readers and writers for directories of newline-delimited JSON records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, least, rand, timestamp_millis, xxhash64
from pyspark.sql.types import StructType

from tapewatch.operators.envelopes import envelope_to_json, log_ms, parse_records
from tapewatch.schemas import ENVELOPE_FIELDS, SHORT_ENVELOPE_FIELDS
from tapewatch.sources.exact_text import read_exact_lines
from tapewatch.sources.storage import file_stream_reader, read_files, write_files

SHARDS = 8

RECORD_LINES_SCHEMA = "payload string"


def scan_envelope_json(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's `payload`, fields (long or short names), `status` and optional `shard`."""
    schema = StructType.fromDDL(f"{RECORD_LINES_SCHEMA}, shard int")
    return parse_records(read_files(spark, path, schema, ["shard"], "text"))


def watch_records(spark: SparkSession, path: str, log_clock: bool = True) -> DataFrame:
    """Stream the records delivered to `path` as `record_id`, `arrived_at` and `payload`.

    A file has a single modification time, but after a backlog its records may span hours.
    `arrived_at` is therefore the record's own log time, if that parses and is earlier than the
    modification time. With `log_clock=False`, the modification time is always used.
    """
    text_df = file_stream_reader(spark).schema(RECORD_LINES_SCHEMA).text(path)
    modified_at = col("_metadata.file_modification_time").alias("arrived_at")
    records = read_exact_lines(text_df, modified_at).withColumnRenamed(
        "value", "payload"
    )
    if log_clock:
        arrived_at = least("arrived_at", timestamp_millis(log_ms()))
        records = parse_records(records).withColumn("arrived_at", arrived_at)
    return records.select(xxhash64("place").alias("record_id"), "arrived_at", "payload")


def records_from_kafka(messages: DataFrame) -> DataFrame:
    """Map rows from a Kafka-style source to the `watch_records` schema."""
    return messages.select(
        xxhash64("topic", "partition", "offset").alias("record_id"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )


def with_random_shard(records: DataFrame, num_shards: int = SHARDS) -> DataFrame:
    """Add a random `shard` column, so that a high-volume session does not cause skew.

    The column is not a shuffle key. A retried task may assign different shards, but only one
    attempt's files are committed. It is a string because the streaming text sink requires one.
    """
    return records.withColumn("shard", floor(rand() * num_shards).cast("string"))


def sink_json_records(
    envelopes: DataFrame, path: str, fields: Sequence[str] = ENVELOPE_FIELDS
) -> None:
    """Overwrite `path` with one JSON record per envelope."""
    write_files(
        envelope_to_json(envelopes, fields).select("payload"), path, file_format="text"
    )


def sink_random_key(
    envelopes: DataFrame,
    path: str,
    num_shards: int = SHARDS,
    fields: Sequence[str] = SHORT_ENVELOPE_FIELDS,
) -> None:
    """Overwrite `path` with JSON records distributed randomly across `shard=<n>` partitions."""
    records = with_random_shard(
        envelope_to_json(envelopes, fields).select("payload"), num_shards
    )
    write_files(records, path, ["shard"], "text")
