"""Helpers for log times in epoch milliseconds. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    overlay,
    pmod,
    substring,
    timestamp_add,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_LOG_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}\z"


def parse_log_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss.` plus 1 to 6 digits to epoch milliseconds; null if invalid."""
    timestamp = concat(text, lit("Z")).try_cast("timestamp")
    return when(text.rlike(_LOG_TIME_PATTERN), unix_millis(timestamp))


def format_log_time(ms: Column) -> Column:
    """Format epoch milliseconds as `yyyy-MM-ddTHH:mm:ss.SSS`."""
    # `date_format` would use the session time zone. The cast does not, but it trims trailing
    # zeros, which the extra microsecond prevents.
    timestamp = timestamp_add(
        "MICROSECOND", ms * 1000 + 1, expr("timestamp_ntz'1970-01-01'")
    )
    return overlay(substring(timestamp.cast("string"), 1, 23), lit("T"), 11)


def floor_to_interval(ms: Column, step_ms: int) -> Column:
    """Round `ms` down to the start of its `step_ms` interval."""
    return ms - pmod(ms, lit(step_ms))


def utc_date(ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(ms / DAY_MS).cast("int"))
