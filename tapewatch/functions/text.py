"""String helpers for splitting lines, matching file names and deriving names from data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    split,
    substring,
    unhex,
    url_encode,
    when,
)

# File name patterns for session logs, and for the subset that is also archived unmodified.
LOG_PREFIX = "fix.log."
LOG_FILE_GLOB = "fix.log.*"
ARCHIVED_LOG_FILE_GLOB = "fix.log.__*"

# A node name consists of a fixed-length prefix, the host and a fixed-length domain.
_NODE_PREFIX_LENGTH = 3
_NODE_DOMAIN_LENGTH = 13

_MAX_NAME_LENGTH = 200
_RESERVED_SUFFIXES = "gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_"


def _escape_regex(text: str) -> str:
    return "".join(c if c.isalnum() or c == " " else rf"\x{{{ord(c):x}}}" for c in text)


def split_fields(line: Column, count: int, delimiter: str = " ") -> list[Column]:
    """Split a line into `count` fields. The last keeps extra delimiters; missing ones are null."""
    parts = split(line, _escape_regex(delimiter), count)
    return [get(parts, index) for index in range(count)]


def matches_glob(name: Column, pattern: str) -> Column:
    """Check whether a name fully matches a glob pattern. Only `*` and `?` are special."""
    wildcards = {"*": ".*", "?": "."}
    prefix = pattern.rstrip("*")
    if prefix != pattern and not wildcards.keys() & set(prefix):
        # Unlike a regular expression, a prefix filter is pushed down to the Parquet scan.
        return name.startswith(prefix)
    regex = "".join(wildcards.get(c) or _escape_regex(c) for c in pattern)
    return name.rlike(rf"(?s)\A{regex}\z")


def safe_file_name(text: Column, keep: str = "@") -> Column:
    """Encode a string as a single path segment, with distinct inputs giving distinct segments.

    Characters other than letters, digits, `._-` and those in `keep` are percent-encoded, as are
    those that would make Spark treat the file as hidden or compressed. Names too long for a file
    system are truncated and suffixed with a digest of the full input.
    """
    name = replace(url_encode(text), lit("*"), lit("%2A"))
    for character in keep:
        name = replace(name, lit(f"%{ord(character):02X}"), lit(character))
    name = regexp_replace(name, r"\A_", "%5F")
    name = regexp_replace(name, rf"(?i)\A\.|\.(?=(?:{_RESERVED_SUFFIXES})\z)", "%2E")
    truncated = concat(
        substring(name, 1, _MAX_NAME_LENGTH - 64), lit("-"), sha2(text, 256)
    )
    # Fast path: nearly all names are already safe, which a single regex match detects.
    safe_pattern = (
        rf"\A[^\W_][\w.{_escape_regex(keep)}-]{{0,{_MAX_NAME_LENGTH - 1}}}+\z"
    )
    return (
        when(text.rlike(rf"{safe_pattern}(?i)(?<!{_RESERVED_SUFFIXES})"), text)
        .when(octet_length(name) <= _MAX_NAME_LENGTH, name)
        .otherwise(truncated)
    )


def node_host(node_name: Column) -> Column:
    """Extract the host from a node name; empty if the name is too short to contain one."""
    length = F.length(node_name) - _NODE_PREFIX_LENGTH - _NODE_DOMAIN_LENGTH
    return substring(node_name, _NODE_PREFIX_LENGTH + 1, greatest(length, lit(0)))


def extract_session_host(session: Column) -> Column:
    """Return the text after the first `@` in a session name, or null if there is no `@`."""
    return get(split(session, "@", 2), 1)


def sha256_digest(*columns: Column) -> Column:
    """Hash string columns into a 32-byte SHA-256 key that replaces them in shuffles and state.

    Lengths are hashed too, so null differs from empty and column boundaries are unambiguous.
    """
    lengths = [
        coalesce(octet_length(column), lit(-1)).cast("string") for column in columns
    ]
    return unhex(sha2(concat_ws(" ", *lengths, *columns), 256))
