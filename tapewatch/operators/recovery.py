"""Recovery of messages from malformed log lines that the standard three-field split would miss.

Handles concatenated entries, irregular whitespace, SOH delimiters and legacy timestamps. Missing
data is never inferred: an entry needs a timestamp, a session, and a message with its checksum field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from tapewatch.operators.envelopes import log_line, log_ms
from tapewatch.operators.rows import block_filter_pushdown, alias_columns
from tapewatch.schemas import ENVELOPE_FIELDS

# Matches the start of an entry: date, time and session, up to the first field of its message.
_ENTRY_START_PATTERN = (
    r"(\d{4}-\d\d-\d\dT|\d{8}-)(\d\d:\d\d:\d\d\.\d{1,6})[ \t]++([^ \t]++)[ \t]++8="
)
_MESSAGE_PATTERN = r"(?s)\A[^ \t]++[ \t]++[^ \t]++[ \t]++(8=.*?\|10=\d{3}\|)"

_LINE_LOCATION_COLUMNS = ("line_id", "host", "file_name", "line_no")


def recover_entries(lines: DataFrame) -> DataFrame:
    """Parse log lines into one row per entry, keeping one row for each line with no entries.

    Each row has the line's location, a 1-based `entry_no` and the three envelope fields. `repaired`
    is false if those fields reproduce the stored line. Rows that cannot be parsed into an envelope
    have a failure `reason` and the unparsed `text` instead.
    """
    pipe_delimited = replace("log_line", lit("\x01"), lit("|"))
    # Lines never contain a newline, so it is a safe separator. Text before the first is not an entry.
    parts = split(regexp_replace(pipe_delimited, _ENTRY_START_PATTERN, "\n$0"), "\n")
    entries = posexplode_outer(F.slice("parts", 2, size("parts"))).alias("at", "entry")
    exploded_df = lines.withColumn("parts", parts).select(
        *_LINE_LOCATION_COLUMNS, "log_line", entries
    )

    date, time, session = (
        regexp_extract("entry", _ENTRY_START_PATTERN, group) for group in (1, 2, 3)
    )
    iso_date = regexp_replace(date, r"\A(\d{4})(\d\d)(\d\d)-", "$1-$2-$3T")
    fields = (
        concat(iso_date, time),
        session,
        regexp_extract("entry", _MESSAGE_PATTERN, 1),
    )
    parsed_df = block_filter_pushdown(
        exploded_df.withColumns(dict(zip(ENVELOPE_FIELDS, fields))), *ENVELOPE_FIELDS
    )

    reason = (
        when(isnull("entry"), "no_entry")
        .when(col("fixlog_message") == "", "cut_message")
        .when(log_ms().isNull(), "bad_time")
    )
    return parsed_df.withColumn("reason", reason).select(
        *_LINE_LOCATION_COLUMNS,
        (col("at") + 1).alias("entry_no"),
        *ENVELOPE_FIELDS,
        *alias_columns(
            repaired=log_line() != col("log_line"),
            text=when(isnotnull("reason"), coalesce("entry", "log_line")),
        ),
        "reason",
    )
