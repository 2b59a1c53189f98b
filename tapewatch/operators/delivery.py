"""Log delivery checks: file inventory, line validation, reconciliation, lag and throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    nullif,
    octet_length,
    timestamp_millis,
    unix_millis,
    when,
)

from tapewatch.functions import fix
from tapewatch.functions.numbers import zero_if_null
from tapewatch.functions.text import LOG_FILE_GLOB, matches_glob, extract_session_host
from tapewatch.functions.times import HOUR_MS, SECOND_MS, floor_to_interval
from tapewatch.operators.decode import read_messages
from tapewatch.operators.envelopes import (
    is_complete,
    log_ms,
    message_digest,
    parse_records,
    split_log_line,
)
from tapewatch.operators.ordered import add_window_columns
from tapewatch.operators.percentiles import percentile, rank_histogram
from tapewatch.operators.rows import alias_columns

# The log shipper buffers a line for at most one second; streaming jobs allow ten seconds of delay.
BUFFER_MS = SECOND_MS
LATE_THRESHOLD_MS = 10 * SECOND_MS


def log_file_inventory(
    lines: DataFrame, shipped_pattern: str = LOG_FILE_GLOB
) -> DataFrame:
    """Summarise each log file's size, session count, time range and out-of-order timestamps."""
    ms = col("ms")
    line_stats = split_log_line(lines).select(
        "host",
        "file_name",
        "line_no",
        "line_id",
        (octet_length("log_line") + 1).alias("bytes"),
        nullif("fixlog_session", lit("")).alias("session"),
        log_ms().alias("ms"),
    )
    return (
        add_window_columns(
            line_stats,
            ["host", "file_name"],
            ["line_no", "line_id"],
            previous={"before": ms},
        )
        .withColumn("shipped", matches_glob(col("file_name"), shipped_pattern))
        .groupBy("host", "file_name", "shipped")
        .agg(
            count("*").alias("line_count"),
            F.sum("bytes").alias("file_bytes"),
            count(ms).alias("timed_lines"),
            count_distinct(when(ms.isNotNull(), col("session"))).alias("sessions"),
            timestamp_millis(F.min(ms)).alias("first_time"),
            timestamp_millis(F.max(ms)).alias("last_time"),
            count_if(ms < col("before")).alias("backward_steps"),
        )
    )


def validate_log_lines(lines: DataFrame) -> DataFrame:
    """Split lines into envelopes and add `reason`: the first failed check, or null if valid."""
    message = col("fixlog_message")
    reason = (
        when(col("log_line") == "", "blank")
        .when(message.isNull(), "too_few_pieces")
        .when(log_ms().isNull(), "bad_time")
        .when(~col("fixlog_session").rlike(r"(?s)\A[0-9]++@."), "bad_session")
        .when(~message.startswith("8="), "bad_start")
        .when(~fix.ends_with_trailer(message), "bad_end")
        .when(message.rlike(rf"(?s){fix.TRAILER_PATTERN}."), "glued")
    )
    return split_log_line(lines).withColumn("reason", reason)


def reconcile_logs_with_stream(lines: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Count messages in the log files, the stream or both, and duplicate deliveries, by session."""

    def select_digests(df: DataFrame, delivered: bool) -> DataFrame:
        return df.filter(is_complete() & log_ms().isNotNull()).select(
            "fixlog_session",
            *alias_columns(digest=message_digest(), delivered=lit(delivered)),
        )

    on_disk = col("on_disk")
    deliveries = col("deliveries")
    status = (
        when(col("in_both") + col("only_in_files") == 0, "no_file")
        .when(col("in_both") + col("only_in_stream") == 0, "never_shipped")
        .when(col("only_in_files") > 0, "lost_lines")
        .otherwise("complete")
    )
    return (
        select_digests(split_log_line(lines), delivered=False)
        .unionByName(select_digests(envelopes, delivered=True))
        .groupBy("fixlog_session", "digest")
        .agg(
            *alias_columns(
                on_disk=~bool_and("delivered"), deliveries=count_if("delivered")
            )
        )
        .groupBy("fixlog_session")
        .agg(
            count_if(on_disk & (deliveries > 0)).alias("in_both"),
            count_if(deliveries == 0).alias("only_in_files"),
            count_if(~on_disk).alias("only_in_stream"),
            F.sum(greatest(deliveries - 1, lit(0))).alias("extra_deliveries"),
        )
        .withColumn("status", status)
    )


def delivery_lag_by_host(envelopes: DataFrame) -> DataFrame:
    """Compute log-to-stream lag statistics per host and arrival hour.

    Duplicate deliveries are included. Negative lag indicates clock skew and is counted as `ahead`.
    """
    lag, weight = col("lag"), col("weight")
    histogram = (
        read_messages(envelopes, "fixlog_session", "arrived_ms", distinct=False)
        .groupBy(
            extract_session_host(col("fixlog_session")).alias("host"),
            timestamp_millis(floor_to_interval(col("arrived_ms"), HOUR_MS)).alias(
                "arrival_hour"
            ),
            (col("arrived_ms") - col("ms")).alias("lag"),
        )
        .agg(count("*").alias("weight"))
    )
    bands = {
        "ahead": lag < 0,
        "over_buffer": lag > BUFFER_MS,
        "late": lag > LATE_THRESHOLD_MS,
    }
    return (
        rank_histogram(histogram, ["host", "arrival_hour"], "lag")
        .groupBy("host", "arrival_hour")
        .agg(
            F.sum(weight).alias("deliveries"),
            percentile("lag", 50).alias("p50_ms"),
            percentile("lag", 99).alias("p99_ms"),
            F.max(lag).alias("max_ms"),
            *(
                F.sum(when(band, weight).otherwise(0)).alias(name)
                for name, band in bands.items()
            ),
        )
    )


def sink_throughput(records: DataFrame) -> DataFrame:
    """Compute record, byte and error counts and per-second peaks for each sink and arrival hour.

    Records redelivered by the transport are counted once; `rereads` counts the duplicates.
    """
    keys = ["sink_name", "arrival_hour"]
    metrics = {
        "records": count("*"),
        "payload_bytes": zero_if_null(F.sum(octet_length("payload"))),
        "rereads": F.sum(col("reads") - 1),
        "malformed": count_if(col("status") == "malformed"),
        "incomplete": count_if(col("status") == "incomplete"),
    }
    deduplicated = records.groupBy(
        "record_id", "sink_name", "arrived_at", "payload"
    ).agg(count("*").alias("reads"))
    return (
        parse_records(deduplicated)
        .groupBy(
            "sink_name",
            floor_to_interval(unix_millis("arrived_at"), SECOND_MS).alias("second"),
        )
        .agg(*alias_columns(**metrics))
        .withColumn(
            "arrival_hour", timestamp_millis(floor_to_interval(col("second"), HOUR_MS))
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.max("records").alias("peak_second_records"),
            F.max("payload_bytes").alias("peak_second_bytes"),
        )
    )
