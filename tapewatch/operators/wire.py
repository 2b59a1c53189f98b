"""Convert logged messages to the wire format that standard FIX tools read."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    when,
)

from tapewatch.functions import fix

WIRE_VERSION = "8=FIX.4.4|"
WIRE_DELIMITER = "\x01"

# Regex and replacement that convert SendingTime (52) and TransactTime (60) to wire format.
_LOGGED_TIME_FIELD = r"\|(52|60)=(\d{4})-(\d\d)-(\d\d)T(\d\d:\d\d:\d\d\.\d{3})(?=\|)"
_WIRE_TIME_FIELD = "|$1=$2$3$4-$5"


def _compute_checksums(texts: pa.Array) -> pa.Array:
    """Sum each string's UTF-8 bytes modulo 256, reading directly from the Arrow buffers."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    prefix_sums = np.zeros(len(data) + 1, np.uint8)
    np.cumsum(np.frombuffer(data, np.uint8), dtype=np.uint8, out=prefix_sums[1:])
    return pa.array(np.diff(prefix_sums[bounds]).astype(np.int32))


def wire_messages(envelopes: DataFrame) -> DataFrame:
    """Add `wire_message` with SOH delimiters and FIX timestamps, plus `body_length` and `checksum`.

    If the message is unframed or already contains the wire delimiter, all three are null and
    `reason` is set.
    """
    message = col("fixlog_message")
    payload = col("payload")
    header_and_body = col("head")
    reason = when(payload.isNull(), "unframed").when(
        message.contains(WIRE_DELIMITER), "holds_wire_delimiter"
    )
    # Prepend the pipe that terminates tag 9 so that every body field has a leading delimiter.
    body = regexp_replace(
        concat(lit("|"), payload), _LOGGED_TIME_FIELD, _WIRE_TIME_FIELD
    )
    pipe_delimited = concat(
        lit(f"{WIRE_VERSION}9="), col("body_length").cast("string"), "body"
    )
    checksum = lpad(
        arrow_udf(_compute_checksums, "int")(header_and_body).cast("string"), 3, "0"
    )
    return (
        envelopes.withColumn("payload", fix.extract_payload(message))
        .withColumn("reason", reason)
        .withColumn("body", when(col("reason").isNull(), body))
        .withColumn("body_length", octet_length("body") - 1)
        .withColumn("head", replace(pipe_delimited, lit("|"), lit(WIRE_DELIMITER)))
        .withColumn("checksum", when(header_and_body.isNotNull(), checksum))
        .withColumn(
            "wire_message",
            concat(header_and_body, lit("10="), "checksum", lit(WIRE_DELIMITER)),
        )
        .drop("payload", "body", "head")
    )
