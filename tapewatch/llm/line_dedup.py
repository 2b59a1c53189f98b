"""Deduplicate passages across the corpus using sliding windows of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    isnull,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tapewatch.llm.text import (
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    lines,
    sliding_windows,
)
from tapewatch.operators.rows import block_filter_pushdown, alias_columns
from tapewatch.operators.skew import salted_join
from tapewatch.sources.storage import materialize


def find_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Find every line in a window of `window_size` lines that occurred earlier in any document.

    Lines are split on line feeds and compared exactly. Lines without words do not count towards a
    window and are removed only if they lie inside a removed one. Occurrences are ordered by
    `doc_id` (nulls last), then position. Windows use the original text, so removals do not cascade.

    Every row is returned. Rows that share an id are ordered by a hash of their text; if that also
    matches, they count as one document and get the same result. Other columns are ignored.

    Returns `doc_id`, the remaining `text` (null for null input), the original `n_lines`, and
    `removed_lines` as zero-based line numbers.
    """
    deduplicated = _strip_repeated_lines(documents, window_size)
    return deduplicated.select("row.doc_id", "text", "n_lines", "removed_lines")


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove the lines found by `find_repeated_lines` and drop documents that lose all their words.

    Only `text` and, if present, `n_chars` are updated. Other columns are unchanged.
    """
    is_unchanged = size("removed_lines") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    retained = block_filter_pushdown(
        _strip_repeated_lines(documents, window_size)
    ).filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return retained.select(row.alias("row")).select("row.*")


def _strip_repeated_lines(documents: DataFrame, window_size: int) -> DataFrame:
    if window_size < 1:
        raise ValueError("width must be at least 1")
    rows = to_keyed_rows(documents, document_key()).join(
        _find_lines_to_remove(documents, window_size), "key", "left"
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    retained_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    return rows.withColumn("lines", lines("row.text")).select(
        "row",
        when(isnull("removed"), col("row.text")).otherwise(retained_text).alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        coalesce("removed", array()).alias("removed_lines"),
    )


def _find_lines_to_remove(documents: DataFrame, window_size: int) -> DataFrame:
    """Return the distinct line numbers covered by duplicate windows in each affected document."""
    windows = materialize(_hash_line_windows(documents, window_size))
    position = struct("key", "first")
    repeated_digests = (
        windows.groupBy("digest")
        .agg(F.min(position).alias("original"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    duplicates = salted_join(windows, repeated_digests, ["digest"]).filter(
        position > col("original")
    )
    # A document has no more windows than lines, so this array is bounded by the document's size.
    covered_lines = flatten(collect_set(sequence("first", "last")))
    return duplicates.groupBy("key").agg(
        sort_array(array_distinct(covered_lines)).alias("removed")
    )


def _hash_line_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window: document `key`, `first` and `last` line, and a 128-bit digest."""

    def with_line_number(line: Column, i: Column) -> Column:
        return when(
            line.rlike(WORD_PATTERN), struct(i.alias("number"), line.alias("line"))
        )

    lines_with_words = array_compact(transform(lines("text"), with_line_number))
    window_text = concat_ws("\n", *(col(str(i))["line"] for i in range(window_size)))
    first, last = (col(str(i))["number"] for i in (0, window_size - 1))
    return (
        documents.select(*alias_columns(key=document_key(), filled=lines_with_words))
        .select("key", inline(sliding_windows(col("filled"), window_size)))
        .select(
            "key",
            *alias_columns(first=first, last=last, digest=unhex(md5(window_text))),
        )
    )
