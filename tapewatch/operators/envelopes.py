"""Convert logged messages between log lines, envelopes and JSON records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, when

from tapewatch.functions.records import (
    preserve_number_literals,
    extract_json_object,
    parse_json_with_sentinel,
    to_json_record,
)
from tapewatch.functions.text import split_fields, sha256_digest
from tapewatch.functions.times import parse_log_time
from tapewatch.operators.rows import block_filter_pushdown
from tapewatch.schemas import ENVELOPE_FIELDS, SHORT_ENVELOPE_FIELDS


def log_ms() -> Column:
    """Return an envelope's log time in epoch milliseconds, or null if it cannot be parsed."""
    return parse_log_time(col("fixlog_timestamp"))


def log_line() -> Column:
    """Reconstruct the original log line from a complete envelope."""
    return concat_ws(" ", *ENVELOPE_FIELDS)


def is_complete() -> Column:
    """Check whether all three envelope fields are non-null."""
    has_time, has_session, has_message = (
        col(field).isNotNull() for field in ENVELOPE_FIELDS
    )
    return has_time & has_session & has_message


def message_digest() -> Column:
    """Return a SHA-256 digest of the three envelope fields, for use as a deduplication key."""
    return sha256_digest(*map(col, ENVELOPE_FIELDS))


def deduplicate_messages(envelopes: DataFrame) -> DataFrame:
    """Return the envelope fields and lowest `record_id` of each distinct message.

    Uses an aggregation rather than a window so that duplicates are combined on the map side.
    """
    return envelopes.groupBy(*ENVELOPE_FIELDS).agg(
        F.min("record_id").alias("record_id")
    )


def split_log_line(
    lines: DataFrame, names: Sequence[str] = ENVELOPE_FIELDS, delimiter: str = " "
) -> DataFrame:
    """Split `log_line` into one column per name, defaulting to the three envelope fields."""
    return lines.withColumns(
        dict(zip(names, split_fields(col("log_line"), len(names), delimiter)))
    )


def envelope_to_json(
    envelopes: DataFrame, names: Sequence[str] = ENVELOPE_FIELDS
) -> DataFrame:
    """Replace the envelope fields with `payload`, a JSON object that uses `names` as its keys."""
    payload = to_json_record([col(field) for field in ENVELOPE_FIELDS], names)
    return envelopes.withColumn("payload", payload).drop(*ENVELOPE_FIELDS)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the envelope fields from `payload`, accepting full or short keys, and add `status`.

    The status is `malformed` if the payload is not a single JSON object, `incomplete` if a field
    is missing, and `ok` otherwise.
    """
    payload = col("payload")
    record = col("_record")
    parsed = records.withColumn(
        "_record",
        parse_json_with_sentinel(payload, ENVELOPE_FIELDS + SHORT_ENVELOPE_FIELDS),
    )
    fields = {
        name: preserve_number_literals(
            coalesce(record[name], record[short_name]), payload
        )
        for name, short_name in zip(ENVELOPE_FIELDS, SHORT_ENVELOPE_FIELDS)
    }
    status = (
        when(record.isNull(), "malformed")
        .when(is_complete(), "ok")
        .otherwise("incomplete")
    )
    envelopes = (
        block_filter_pushdown(parsed, "_record")
        .withColumn("_record", extract_json_object(record, payload))
        .withColumns(fields)
        .withColumn("status", status)
        .drop("_record")
    )
    return block_filter_pushdown(envelopes, *ENVELOPE_FIELDS, "status")
