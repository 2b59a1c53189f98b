"""Encode typed orders as FIX messages: a new order, then the broker's fill or business reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    isnull,
    length,
    lit,
    when,
)

from tapewatch.functions import layouts
from tapewatch.functions.numbers import zero_pad
from tapewatch.functions.text import node_host
from tapewatch.functions.times import format_log_time
from tapewatch.operators.ordered import add_row_numbers
from tapewatch.schemas import ENVELOPE_FIELDS

# A message is sent and logged 1 ms after its transaction time; broker processing takes 5 ms.
ENGINE_LATENCY_MS = 1
EXECUTION_LATENCY_MS = 5

# `reject_draw` ranges from 0 to 100 inclusive, so rate r gives a reject probability of r/101.
REJECT_DRAWS = 101

# Maps each variable tag, except sender and receiver, to its `format_field_values` column.
_TAG_COLUMNS = {
    **dict.fromkeys((34, 45), "seq_text"),
    **dict.fromkeys((11, 17, 37, 41), "id_text"),
    **dict.fromkeys((14, 32, 38), "quantity_text"),
    **dict.fromkeys((6, 31, 44), "price_text"),
    52: "fixlog_timestamp",
    54: "side_code_text",
    55: "symbol",
    60: "transacted",
}
_ID_DIGITS = 10

_YEAR_3000_MS = 32_503_680_000_000
_TEXT_COLUMNS = ("pid", "host", "symbol")
_NUMERIC_COLUMNS = (
    "order_id",
    "order_ms",
    "quantity",
    "price",
    "side_code",
    "reject_draw",
)


def invalid_ticket_reason() -> Column:
    """Return the reason a ticket cannot round-trip through a log line, or null if it is valid."""
    has_null = greatest(*(isnull(name) for name in _TEXT_COLUMNS + _NUMERIC_COLUMNS))
    reason = when(has_null, "missing_value").when(
        ~col("order_ms").between(0, _YEAR_3000_MS - 1), "time_out_of_range"
    )
    for name in _TEXT_COLUMNS:
        reason = reason.when(~col(name).rlike(r"\A[^|\x00-\x20]++\z"), f"bad_{name}")
    return reason


def filter_valid_tickets(tickets: DataFrame) -> DataFrame:
    """Return the tickets that can be encoded. Amounts and side codes are not range-checked."""
    return tickets.filter(invalid_ticket_reason().isNull())


def filter_invalid_tickets(tickets: DataFrame) -> DataFrame:
    """Return the tickets that fail validation, with a `reason` column."""
    return tickets.withColumn("reason", invalid_ticket_reason()).dropna(
        subset=["reason"]
    )


def add_session_sequence(orders: DataFrame) -> DataFrame:
    """Add `seq`, a 1-based row number per session, ordered by time and order ID.

    Both parties send one message per order, so `seq` is used for all sequence numbers and IDs.
    """
    return add_row_numbers(
        orders, ["pid", "host"], ["order_ms", "order_id"], "seq", stored=True
    )


def add_session_identity(orders: DataFrame, trim_host: bool = False) -> DataFrame:
    """Add the session, client and broker IDs. Set `trim_host` if `host` is a full node name."""
    pid = col("pid")
    host = node_host(col("host")) if trim_host else col("host")
    return orders.withColumns(
        {
            "fixlog_session": concat(pid, lit("@"), host),
            "client": concat(lit("CLIENT_"), pid, lit("_"), host),
            "broker": concat(lit("BROKER_"), pid, lit("_"), host),
        }
    )


def flag_rejects(orders: DataFrame, reject_rate: Column | int = 0) -> DataFrame:
    """Add `rejected`, true where the order's `reject_draw` is below `reject_rate`."""
    return orders.withColumn("rejected", col("reject_draw") < reject_rate)


def _payload(type_code: str, sender_col: str, receiver_col: str) -> Column:
    """Build the header and body for a message type from the `format_field_values` columns."""
    fixed_values = {35: type_code, **layouts.FIXED_VALUES[type_code]}
    tag_columns = {49: sender_col, 56: receiver_col, **_TAG_COLUMNS}
    parts, literal = [], ""
    for tag in layouts.HEADER_TAGS + layouts.BODY_TAGS[type_code]:
        if tag in fixed_values:
            literal += f"{tag}={fixed_values[tag]}|"
        else:
            parts += [lit(f"{literal}{tag}="), tag_columns[tag]]
            literal = "|"
    return concat(*parts, lit(literal))


def encode_new_order() -> Column:
    """Build the payload for the client's limit order."""
    return _payload(layouts.NEW_ORDER, "client", "broker")


def encode_execution() -> Column:
    """Build the payload for the broker's full fill at the order price."""
    return _payload(layouts.FILL, "broker", "client")


def encode_reject() -> Column:
    """Build the payload for the business reject that the broker sends instead of a fill."""
    return _payload(layouts.REJECT, "broker", "client")


def frame_message(payload: Column) -> Column:
    """Wrap a payload with the FIX version, length in characters and the logs' constant checksum."""
    body_length = length(payload).cast("string")
    return concat(
        lit(f"{layouts.BEGIN_STRING}9="),
        body_length,
        lit("|"),
        payload,
        lit(layouts.TRAILER),
    )


def explode_order_legs(
    orders: DataFrame,
    engine_ms: int = ENGINE_LATENCY_MS,
    execution_ms: int = EXECUTION_LATENCY_MS,
) -> DataFrame:
    """Explode each order into an `order` and a `reply` leg, with `transact_ms` and `sent_ms`."""
    delay_ms = when(col("leg") == "reply", engine_ms + execution_ms).otherwise(0)
    return (
        orders.withColumn("leg", explode(array(lit("order"), lit("reply"))))
        .withColumn("transact_ms", col("order_ms") + delay_ms)
        .withColumn("sent_ms", col("transact_ms") + engine_ms)
    )


def format_field_values(legs: DataFrame) -> DataFrame:
    """Add the string columns needed to encode each leg's FIX message."""
    formatted = {
        "fixlog_timestamp": format_log_time(col("sent_ms")),
        "transacted": format_log_time(col("transact_ms")),
        **{
            f"{n}_text": col(n).cast("string")
            for n in ("seq", "quantity", "price", "side_code")
        },
    }
    padded_id = zero_pad(col("seq_text"), _ID_DIGITS)
    return (
        add_session_identity(legs)
        .withColumns(formatted)
        .withColumn("id_text", padded_id)
    )


def render_legs(legs: DataFrame) -> DataFrame:
    """Add `payload` and the envelope fields to each leg. Requires `seq` and `rejected`.

    This step widens the rows, so shuffle and sort before calling it.
    """
    payload = (
        when(col("leg") == "order", encode_new_order())
        .when(col("rejected"), encode_reject())
        .otherwise(encode_execution())
    )
    encoded = format_field_values(legs).withColumn("payload", payload)
    return encoded.withColumn("fixlog_message", frame_message(col("payload")))


def prepare_orders(tickets: DataFrame, reject_rate: int = 0) -> DataFrame:
    """Filter to valid tickets and add `seq` and `rejected`, ready for `explode_order_legs`."""
    return flag_rejects(
        add_session_sequence(filter_valid_tickets(tickets)), reject_rate
    )


def orders_to_log(
    tickets: DataFrame,
    reject_rate: int = 0,
    engine_ms: int = ENGINE_LATENCY_MS,
    execution_ms: int = EXECUTION_LATENCY_MS,
) -> DataFrame:
    """Encode each valid ticket as two envelopes, with `order_id` and `leg`."""
    legs = explode_order_legs(
        prepare_orders(tickets, reject_rate), engine_ms, execution_ms
    )
    return render_legs(legs).select("order_id", "leg", *ENVELOPE_FIELDS)
