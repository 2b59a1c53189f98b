"""Column expressions for splitting text into words and lines and building document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return make_valid_utf8(empty_if_null(text))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cleaning the text with `sanitize_utf8`."""
    return documents.select(
        col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )


def words(text: Column | str) -> Column:
    """Return the words of a text, in order."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def count_words(text: Column | str) -> Column:
    """Return the number of words in a text as a bigint."""
    return regexp_count(empty_if_null(text), lit(WORD_PATTERN)).cast("bigint")


def lines(text: Column | str) -> Column:
    """Split text on line feeds. Empty text yields one empty line."""
    return split(empty_if_null(text), "\n")


def sliding_windows(items: Column, width: int) -> Column:
    """Return each window of `width` consecutive elements as a struct with fields `0`, `1`, ..."""
    num_windows = greatest(size(items) - (width - 1), lit(0))
    shifted = (
        F.slice(items, shift + 1, num_windows).alias(str(shift))
        for shift in range(width)
    )
    return arrays_zip(*shifted)


def document_key(*extra_columns: str) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    The key sorts by id, nulls last. Its digest covers the text and any `extra_columns`.
    """
    key = struct(isnull("doc_id"), "doc_id", xxhash64("text", *extra_columns))
    # Match the type of a materialized key, so joining against one needs no extra cast.
    return key.cast("struct<anonymous: boolean, doc_id: bigint, digest: bigint>")


def to_keyed_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Return each document as a `key` and a nested `row` struct, avoiding column name clashes."""
    return documents.select(key.alias("key"), struct("*").alias("row"))
