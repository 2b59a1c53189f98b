"""Test deduplication of three-line windows against a sequential, single-pass reference."""

from collections import Counter
from random import Random

from pyspark.sql.functions import lit

from tapewatch.llm.line_dedup import find_repeated_lines, remove_repeated_lines
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents,
    words,
)


def reference_deduplicate(texts):
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if words(line)]
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i] for i in indices)
            removed.update(range(indices[0], indices[-1] + 1) if window in seen else ())
            seen.add(window)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(removed)


def test_matches_reference_on_skewed_random_lines(spark, tiny_slices):
    rng = Random(0)
    lines = [*"abcdefghijk", "", " ", "a ", "x\ny\nz", "x\ny\nz"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(150)]
    actual = rows(find_repeated_lines(make_documents_df(spark, make_documents(*texts))))
    assert [(row[1], row[3]) for row in actual] == list(reference_deduplicate(texts))


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = (
        "a\nb\nc\nd",
        "x\na\nb\n\nc\nd\ny",
        "a\nb\nx",
        "r\nr\nr\nr",
        "b\nc\nd\n",
        None,
    )
    documents_df = make_documents_df(spark, make_documents(*texts)).withColumn(
        "n_chars", lit(99).cast("bigint")
    )
    deduplicated_df = remove_repeated_lines(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert rows(deduplicated_df, "doc_id", "text", "n_chars") == [
        (0, "a\nb\nc\nd", 99),
        (1, "x\ny", 3),
        (2, "a\nb\nx", 99),
        (3, "r", 1),
        (5, None, 99),
    ]


def test_preserves_columns_and_removes_only_duplicates_on_edge_cases(odd_documents):
    deduplicated_df = remove_repeated_lines(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert set(rows(deduplicated_df, "key", "removed_lines")) == {
        ("own key", "own removed_lines")
    }
    before = Counter(EDGE_CASE_DOCUMENTS)
    after = Counter(rows(deduplicated_df, "doc_id", "text", "source"))
    assert [doc_id for doc_id, _, _ in before - after] == [17, 18, None]
    assert [(doc_id, text.count("\n")) for doc_id, text, _ in after - before] == [
        (18, 1)
    ]


def test_handles_very_long_document_and_empty_input(spark, no_documents):
    text = "\n".join(str(n % 60_000) for n in range(120_000))
    deduplicated_df = remove_repeated_lines(
        make_documents_df(spark, make_documents(text))
    )
    assert rows(deduplicated_df, "text") == [(text[: len(text) // 2],)]
    assert remove_repeated_lines(no_documents).isEmpty()
