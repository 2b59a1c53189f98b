"""Session-level reports on traffic, sequence numbers and runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from tapewatch.functions import fix
from tapewatch.functions.layouts import FILL, NEW_ORDER, REJECT
from tapewatch.functions.times import MINUTE_MS, SECOND_MS, format_log_time, utc_date
from tapewatch.operators.decode import read_messages
from tapewatch.operators.encode import REJECT_DRAWS, add_session_identity
from tapewatch.operators.envelopes import log_line, log_ms
from tapewatch.operators.frames import TrailingSum, aggregate_ticks, add_trailing_sums
from tapewatch.operators.generate import DEFAULT_SETTINGS
from tapewatch.operators.ordered import add_row_numbers, add_window_columns
from tapewatch.operators.rows import alias_columns


def session_summary_columns(
    first_ms: Column, last_ms: Column, message_count: Column, total_bytes: Column
) -> list[Column]:
    """Build the session summary columns from a time range, message count and byte total."""
    seconds = (last_ms - first_ms) / SECOND_MS
    return alias_columns(
        start_time=format_log_time(first_ms),
        end_time=format_log_time(last_ms),
        total_msgs=message_count,
        total_seconds=seconds,
        msgs_per_sec=try_divide(message_count, seconds),
        total_bytes=total_bytes,
        avg_msg_size=total_bytes / message_count,
    )


def session_stats(envelopes: DataFrame) -> DataFrame:
    """Compute summary statistics per session, including rows with unparseable timestamps.

    Byte counts come from `message_size` and do not represent file sizes.
    """
    size = fix.message_size(col("fixlog_message"))
    return (
        envelopes.select("fixlog_session", *alias_columns(ms=log_ms(), size=size))
        .groupBy("fixlog_session")
        .agg(
            *session_summary_columns(
                F.min("ms"), F.max("ms"), count("*"), F.sum("size")
            )
        )
    )


def session_peak_rate(envelopes: DataFrame) -> DataFrame:
    """Compute each session's peak deduplicated throughput over sliding 1s and 60s windows."""
    keys = ["fixlog_session"]
    messages = read_messages(envelopes, *keys, "size")
    rates = add_trailing_sums(
        aggregate_ticks(messages, keys, messages=count("*"), bytes=F.sum("size")),
        keys,
        second_msgs=TrailingSum("messages", SECOND_MS - 1),
        second_bytes=TrailingSum("bytes", SECOND_MS - 1),
        minute_msgs=TrailingSum("messages", MINUTE_MS - 1),
    )
    first_peak_ms = max_by("ms", struct("second_msgs", -col("ms")))
    return rates.groupBy(*keys).agg(
        F.max("second_msgs").alias("peak_second_msgs"),
        timestamp_millis(first_peak_ms).alias("peak_second_end"),
        F.max("second_bytes").alias("peak_second_bytes"),
        F.max("minute_msgs").alias("peak_minute_msgs"),
    )


def sequence_breaks(envelopes: DataFrame) -> DataFrame:
    """Find non-consecutive sequence numbers per session and sender, classified by `kind`."""
    keys = ["fixlog_session", "sender"]
    seq, prev_seq = col("seq"), col("prev_seq")
    messages = read_messages(envelopes, required=[*keys, "seq"], resends=False)
    kind = (
        when(seq > prev_seq, "gap")
        .when(seq == prev_seq, "repeat")
        .when(seq == 1, "reset")
        .otherwise("backward")
    )
    return (
        add_window_columns(
            messages, keys, ["ms", "seq", "record_id"], previous={"prev_seq": seq}
        )
        .filter(seq != prev_seq + 1)
        .select(
            "record_id",
            *keys,
            timestamp_millis("ms").alias("log_time"),
            prev_seq,
            seq,
            kind.alias("kind"),
            greatest(seq - prev_seq - 1, lit(0)).alias("missing"),
        )
    )


def resend_audit(envelopes: DataFrame) -> DataFrame:
    """Compare each resend to the latest preceding original with the same day and sequence number.

    Position calculations exclude resends, which is only safe when the verdict is `repeat`.
    `altered` means the type or terms differ, and `no_original` means the resend is the only
    record of the message.
    """
    keys = ["fixlog_session", "sender", "seq"]
    compare_cols = ["type", "symbol", "quantity", "price", "sign"]
    is_resend = fix.is_resend(col("fixlog_message"))
    messages = read_messages(
        envelopes, *compare_cols, required=keys, resend=is_resend
    ).select(
        "record_id",
        "ms",
        "resend",
        *keys,
        utc_date(col("ms")).alias("day"),
        struct(*compare_cols).alias("terms"),
    )
    original = when(~col("resend"), struct("record_id", "terms"))
    verdict = (
        when(isnull("original"), "no_original")
        .when(col("original.terms") == col("terms"), "repeat")
        .otherwise("altered")
    )
    audit_cols = alias_columns(
        original_record_id=col("original.record_id"), verdict=verdict
    )
    order_by = ["ms", "resend", "record_id"]
    return (
        add_window_columns(
            messages, [*keys, "day"], order_by, previous={"original": original}
        )
        .filter("resend")
        .select("record_id", *keys, *audit_cols)
    )


def run_audit(runs: DataFrame, envelopes: DataFrame) -> DataFrame:
    """As-of join messages to their session's runs and compare activity with the run settings.

    `overtime` counts messages logged after the planned end of the run.
    """
    session_runs = add_session_identity(
        runs.withColumnRenamed("node_name", "host"), trim_host=True
    )
    session_runs = session_runs.fillna(DEFAULT_SETTINGS).withColumn(
        "ms", unix_millis("started_at")
    )
    planned_end = col("ms") + col("run_minutes").cast("bigint") * MINUTE_MS
    start_events = session_runs.groupBy("fixlog_session", "ms").agg(
        F.min(struct("run_id", planned_end.alias("end_ms"))).alias("launch")
    )
    messages = read_messages(envelopes, "type", required=["fixlog_session"])
    # Start events have a null record_id, so they sort before messages in the same millisecond.
    timeline = add_window_columns(
        messages.unionByName(start_events, allowMissingColumns=True),
        ["fixlog_session"],
        ["ms", "record_id"],
        previous={"run": col("launch")},
    )
    count_exprs = {
        "new_orders": count_if(col("type") == NEW_ORDER),
        "fills": count_if(col("type") == FILL),
        "rejects": count_if(col("type") == REJECT),
        "overtime": count_if(col("ms") > col("run.end_ms")),
    }
    run_counts = (
        timeline.filter(col("launch").isNull())
        .groupBy("run.run_id")
        .agg(*alias_columns(**count_exprs))
    )
    expected_share = least(greatest(col("reject_rate") / REJECT_DRAWS, lit(0)), lit(1))
    return (
        session_runs.join(run_counts, "run_id", "left")
        .fillna(0, list(count_exprs))
        .select(
            "run_id",
            "fixlog_session",
            *count_exprs,
            expected_share.alias("expected_reject_share"),
            try_divide("rejects", col("fills") + col("rejects")).alias("reject_share"),
        )
    )


def validate_session_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add the log time `ms` and a validation failure `reason`, which is null for valid rows."""
    session = col("fixlog_session")
    message = col("fixlog_message")
    text = concat(session, message)
    reason = (
        when(isnull("ms"), "bad_time")
        .when(session.isNull() | (session == ""), "no_session")
        .when(message.isNull(), "no_message")
        .when(text.contains("\n") | text.contains("\r"), "line_break")
    )
    return envelopes.withColumn("ms", log_ms()).withColumn("reason", reason)


def session_log_lines(validated_envelopes: DataFrame) -> DataFrame:
    """Build each session's log lines, numbered by log time and then `record_id`.

    Expects the materialized output of `validate_session_envelopes`.
    """
    valid_rows = validated_envelopes.filter(isnull("reason"))
    numbered = add_row_numbers(
        valid_rows, ["fixlog_session"], ["ms", "record_id"], "line_no", stored=True
    )
    return numbered.select("fixlog_session", "line_no", log_line().alias("log_line"))
