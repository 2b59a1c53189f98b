"""Decode FIX message envelopes into typed columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from tapewatch.functions import fix
from tapewatch.functions.layouts import NEW_ORDER, TYPE_NAMES
from tapewatch.operators.envelopes import log_ms, message_digest
from tapewatch.operators.rows import block_filter_pushdown, alias_columns

# Decoders available to `read_messages`, keyed by field name. Each takes the message column.
_FIELD_DECODERS: dict[str, Callable[[Column], Column]] = {
    "type": fix.type_code,
    "symbol": fix.decode_symbol,
    "quantity": fix.decode_quantity,
    "price": fix.decode_price,
    "notional": fix.decode_notional,
    "sign": fix.decode_side_sign,
    "client_order_id": fix.client_order_id,
    "seq": fix.sequence_number,
    "size": fix.message_size,
    "sender": lambda message: fix.extract_tag(message, 49),
    "receiver": lambda message: fix.extract_tag(message, 56),
    "arrived_ms": lambda _: unix_millis("arrived_at"),
    "digest": lambda _: message_digest(),
}


def decode_messages(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each envelope into a row of eight typed fields plus the original envelope fields.

    Columns named in `keep` come first.
    """
    message = col("fixlog_message")
    amounts = {
        "Quantity": fix.decode_quantity(message),
        "Price": fix.decode_price(message),
    }
    return envelopes.withColumns(amounts).select(
        *keep,
        fix.decode_message_type(message).alias("MessageType"),
        fix.decode_symbol(message).alias("Symbol"),
        fix.decode_text(message).alias("Text"),
        "Quantity",
        "Price",
        fix.notional(col("Price"), col("Quantity")).alias("Notional"),
        fix.decode_side(message).alias("Side"),
        fix.decode_side_sign(message).alias("SideSign"),
        "fixlog_session",
        "fixlog_message",
        "fixlog_timestamp",
    )


def filter_new_orders(decoded: DataFrame) -> DataFrame:
    """Filter a decoded table to new orders, including those the broker later rejected."""
    return decoded.filter(col("MessageType") == TYPE_NAMES[NEW_ORDER])


def read_messages(
    envelopes: DataFrame,
    *fields: str,
    types: Sequence[str] | None = None,
    required: Sequence[str] = (),
    timed: bool = True,
    distinct: bool = True,
    resends: bool = True,
    **derived: Column,
) -> DataFrame:
    """Project envelopes to `record_id`, the log time `ms` and the requested typed fields.

    Only the requested fields are decoded, once each, after filtering by message type.

    Args:
        fields: names of decoded fields, or of input columns to pass through.
        types: values of tag 35 to keep; all messages by default.
        required: additional fields; rows with a null in any of them are dropped.
        timed: drop rows whose log time cannot be parsed.
        distinct: deduplicate messages, keeping the lowest `record_id`. All requested fields
            must then be derived from the three envelope fields.
        resends: keep messages that the sender marked as possible duplicates.
        derived: additional columns computed from the three envelope fields.
    """
    message = col("fixlog_message")
    if types is not None:
        envelopes = envelopes.filter(fix.type_code(message).isin(*types))
    if not resends:
        envelopes = envelopes.filter(~fix.is_resend(message))
    names = [*required, *fields]
    passthrough = [name for name in names if name not in _FIELD_DECODERS]
    decoded = {
        name: _FIELD_DECODERS[name](message)
        for name in names
        if name in _FIELD_DECODERS
    } | derived
    columns = alias_columns(ms=log_ms(), **decoded, _digest=message_digest())
    # Columns not listed in `block_filter_pushdown` can still be pruned if unused downstream.
    time_cols = ["ms"] if timed else []
    df = block_filter_pushdown(
        envelopes.select("record_id", *passthrough, *columns), *time_cols, *decoded
    )
    for name in [*required, *time_cols]:
        df = df.filter(col(name).isNotNull())
    if distinct:
        # Duplicates match on every field; grouping by digest avoids shuffling the message text.
        deduplicated = df.groupBy(*df.columns[1:]).agg(
            F.min("record_id").alias("record_id")
        )
        df = deduplicated.select(*df.columns)
    return df.drop("_digest")
