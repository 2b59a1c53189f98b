"""Serialize and parse the JSON records produced by the log shippers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Captures the text before the next unquoted number, then that number if it ends a JSON value.
_NEXT_NUMBER_PATTERN = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?=\s*+[,\]}])"
)


def to_json_record(values: Sequence[Column], names: Sequence[str]) -> Column:
    """Serialize exactly the given fields as a single-line JSON object, including nulls."""
    fields = [value.alias(name) for value, name in zip(values, names, strict=True)]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _payload_sentinel(payload: Column) -> Column:
    return xxhash64(payload).cast("string")


def parse_json_with_sentinel(payload: Column, names: Sequence[str]) -> Column:
    """Parse a payload for `extract_json_object`, as a separate step so callers can parse once.

    `from_json` stops after the first value and would accept `{} junk`. To detect trailing content,
    the payload is parsed as the first of two array elements. The second is a sentinel that must
    follow it immediately. The sentinel is the payload's own hash, so the payload cannot contain it.

    The parser would also round numbers to doubles, so each is quoted and wrapped in sentinels.
    """
    sentinel = _payload_sentinel(payload)
    replacement = concat(lit('$1"<'), sentinel, lit("<$2>"), sentinel, lit('>"'))
    escaped_payload = regexp_replace(payload, lit(_NEXT_NUMBER_PATTERN), replacement)
    parts = ('{"items":[', escaped_payload, ',{"seal":"', sentinel, '"}]}')
    fields_ddl = ", ".join(f"`{name}` string" for name in (*names, "seal"))
    schema = f"items array<struct<{fields_ddl}>>, unreadable string"
    return from_json(concat(*map(lit, parts)), schema, _STRICT_JSON_OPTIONS)


def extract_json_object(parsed: Column, payload: Column) -> Column:
    """Return top-level fields as a struct of strings; null unless the payload is one JSON object.

    Duplicate keys resolve to the last value. Non-string values are returned as compact JSON.
    """
    items = parsed["items"]
    is_valid = parsed["unreadable"].isNull() & (
        get(items, 1)["seal"] == _payload_sentinel(payload)
    )
    return when(is_valid, get(items, 0))


def preserve_number_literals(field: Column, payload: Column) -> Column:
    """Restore the payload's original number literals in a field from `extract_json_object`."""
    sentinel = _payload_sentinel(payload)
    sentinel_pattern = concat(lit('"?<'), sentinel, lit("<|>"), sentinel, lit('>"?'))
    return when(
        field.contains("<"), regexp_replace(field, sentinel_pattern, "")
    ).otherwise(field)
