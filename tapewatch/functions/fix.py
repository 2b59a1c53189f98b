"""Extract fields from pipe-delimited FIX messages.

A field matches only if it has a pipe on both sides and its value fully matches its pattern, so
`|155=F|` is never mistaken for tag 55. The first match is used. Malformed messages never fail a
job: missing, unparseable or overflowing values become null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    substring,
    try_element_at,
    when,
)

from tapewatch.functions.layouts import MESSAGE_OVERHEAD, NEW_ORDER, TYPE_NAMES
from tapewatch.schemas import AMOUNT

# Value patterns for each field type. Possessive quantifiers keep matching time
# linear on very long values.
ANY_VALUE = "[^|]++"
TYPE_VALUE = "[0-9A-Za-z]"
SYMBOL_VALUE = "[A-Z.]++"
TEXT_VALUE = "[A-Za-z.]++"
QUANTITY_VALUE = "[0-9]++"
PRICE_VALUE = "[0-9]*+[.]*+[0-9]*+"
SIDE_VALUE = "[0-9A-Z]"

# Message framing. The trailer's leading pipe is also the payload's last character.
_HEADER_PATTERN = r"\A8=[^|]++\|9=([0-9]{1,9})\|"
TRAILER_PATTERN = r"\|10=[0-9]{3}\|"
_TRAILER_BYTES = 8


def _byte_substring(text: Column, start: Column | int, length: Column | int) -> Column:
    """Take a substring by byte offset, avoiding the scan that character offsets require."""
    return substring(text.cast("binary"), start, length).cast("string")


def _extract_tag_or_empty(message: Column, tag: int, pattern: str) -> Column:
    return regexp_extract(message, rf"\|{tag}=({pattern})\|", 1)


def _look_up(code: Column, mapping: Mapping[str, object]) -> Column:
    """Look up a code in a map, evaluating it once rather than per branch of a `when` chain."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), code)


def extract_tag(message: Column, tag: int, pattern: str = ANY_VALUE) -> Column:
    """Return the tag's first value that fully matches `pattern`; null if missing or empty."""
    return nullif(_extract_tag_or_empty(message, tag, pattern), lit(""))


def tag_equals(message: Column, tag: int, *values: str) -> Column:
    """Check whether the tag's first non-empty value is one of `values`; never null."""
    return _extract_tag_or_empty(message, tag, ANY_VALUE).isin(*values).eqNullSafe(True)


def type_code(message: Column) -> Column:
    """Return the one-character message type in tag 35, or an empty string if there is none."""
    return _extract_tag_or_empty(message, 35, TYPE_VALUE)


def decode_message_type(message: Column) -> Column:
    """Return `NewOrderSingle`, `Execution`, `BusinessReject` or `Other`; never null."""
    return coalesce(_look_up(type_code(message), TYPE_NAMES), lit("Other"))


def decode_symbol(message: Column) -> Column:
    """Extract the symbol (tag 55), which may contain only uppercase letters and dots."""
    return extract_tag(message, 55, SYMBOL_VALUE)


def decode_text(message: Column) -> Column:
    """Extract the text field (tag 58), which may contain only letters and dots."""
    return extract_tag(message, 58, TEXT_VALUE)


def decode_quantity(message: Column, tag: int = 38) -> Column:
    """Parse an unsigned share count from `tag`, which defaults to the order quantity."""
    return extract_tag(message, tag, QUANTITY_VALUE).try_cast("int")


def decode_price(message: Column, tag: int = 44) -> Column:
    """Parse an unsigned price, rounded half up to cents. `tag` defaults to the limit price."""
    return extract_tag(message, tag, PRICE_VALUE).try_cast(AMOUNT)


def notional(price: Column, quantity: Column) -> Column:
    """Return price times quantity, or null if the result overflows `AMOUNT`."""
    return (price * quantity).try_cast(AMOUNT)


def decode_notional(message: Column) -> Column:
    """Return the limit price, rounded to cents, times the order quantity."""
    return notional(decode_price(message), decode_quantity(message))


def decode_side_sign(message: Column) -> Column:
    """Return 1 for a buy, -1 for a sell and null for any other side."""
    return _look_up(_extract_tag_or_empty(message, 54, SIDE_VALUE), {"1": 1, "2": -1})


def decode_side(message: Column) -> Column:
    """Return the side as `Buy`, `Sell` or `Other`; never null."""
    side = _look_up(
        _extract_tag_or_empty(message, 54, SIDE_VALUE), {"1": "Buy", "2": "Sell"}
    )
    return coalesce(side, lit("Other"))


def sequence_number(message: Column) -> Column:
    """Parse the sequence number (tag 34); null unless it is 1 to 18 digits."""
    digits = regexp_extract(
        _extract_tag_or_empty(message, 34, ANY_VALUE), r"\A[0-9]{1,18}\z", 0
    )
    return nullif(digits, lit("")).cast("bigint")


def client_order_id(message: Column) -> Column:
    """Return the join key for an order and its replies: tag 11 on new orders, otherwise tag 41."""
    is_order = type_code(message) == NEW_ORDER
    order_id, orig_order_id = (
        _extract_tag_or_empty(message, tag, ANY_VALUE) for tag in (11, 41)
    )
    return nullif(when(is_order, order_id).otherwise(orig_order_id), lit(""))


def is_resend(message: Column) -> Column:
    """Check whether the sender flagged the message as a possible duplicate."""
    return tag_equals(message, 43, "Y")


def message_size(message: Column) -> Column:
    """Return the message size used in traffic reports: character count plus a fixed overhead."""
    return coalesce(F.length(message), lit(0)) + MESSAGE_OVERHEAD


def extract_body_length(message: Column) -> Column:
    """Return the declared body length N if the message starts with `8=V|9=N|`, otherwise null."""
    return nullif(regexp_extract(message, _HEADER_PATTERN, 1), lit("")).cast("int")


def ends_with_trailer(message: Column) -> Column:
    """Check whether the message ends with `|10=CCC|`."""
    return _byte_substring(message, -_TRAILER_BYTES, _TRAILER_BYTES).rlike(
        TRAILER_PATTERN
    )


def extract_payload(message: Column) -> Column:
    """Return the payload between the header and `10=CCC|`; null if any of the three is missing."""
    header_size = octet_length(regexp_extract(message, _HEADER_PATTERN, 0))
    payload_size = octet_length(message) - header_size - (_TRAILER_BYTES - 1)
    is_framed = (header_size > 0) & (payload_size > 0) & ends_with_trailer(message)
    return when(is_framed, _byte_substring(message, header_size + 1, payload_size))
