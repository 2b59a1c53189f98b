"""Test quality metrics against a plain Python reference, and host rejection on synthetic hosts."""

import re
from collections import Counter

import pytest

from tapewatch.llm import quality
from tapewatch.llm.quality import (
    METRIC_COLUMNS,
    fit_prior,
    evaluate_quality,
    filter_by_quality,
)
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents,
    generate_text,
    words,
)
from tests.test_query_plans import get_executed_plan


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_distinct_words(count, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(count))


def test_metrics_and_filtering_match_reference_on_edge_cases(odd_documents):
    expected = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(
        rows(evaluate_quality(odd_documents), "doc_id", *METRIC_COLUMNS)
    ) == Counter(expected)
    passing_rows = [
        row
        for row, m in zip(EDGE_CASE_DOCUMENTS, expected)
        if m[1] >= 50 and 2 * m[5] <= m[1]
    ]
    filtered_df = filter_by_quality(odd_documents)
    assert filtered_df.columns == odd_documents.columns
    assert Counter(rows(filtered_df, "doc_id", "text", "source")) == Counter(
        passing_rows
    )


def test_quality_rules_at_threshold_boundaries(spark):
    half_repeated = f"{make_distinct_words(15)} {make_distinct_words(30, 'x')} {make_distinct_words(15)}"
    texts = (
        make_distinct_words(49),
        make_distinct_words(50),
        half_repeated,
        half_repeated.replace("x0", ""),
    )
    evaluated_df = evaluate_quality(
        make_documents_df(
            spark, make_documents(*texts, "a a a a b", "a b\n \na b\n \na b ")
        )
    )
    assert rows(
        evaluated_df, "doc_id", "n_words", "n_dup_lines", "n_repeat_words", "kept"
    ) == [
        (0, 49, 0, 0, False),
        (1, 50, 0, 0, True),
        (2, 60, 0, 30, True),
        (3, 59, 0, 30, False),
        (4, 5, 0, 4, False),
        (5, 6, 1, 6, False),
    ]


def test_rejects_host_with_high_failure_rate_unless_sample_is_small(spark):
    counts_by_url = {
        f"http://site{n}.test/": (36 + n % 4, 4 - n % 4) for n in range(60)
    }
    counts_by_url |= {
        "https://WWW.Spam.test/a": (2, 20),
        "http://spam.test/b?c": (2, 20),
    }
    counts_by_url |= {"http://unlucky.test/": (1, 2), None: (1, 40)}
    documents = [
        (0, text, url)
        for url, (n_passing, n_failing) in counts_by_url.items()
        for text in [generate_text(0)] * n_passing + ["too short"] * n_failing
    ]
    evaluated_df = evaluate_quality(make_documents_df(spark, documents)).where(
        "NOT base_failed"
    )
    assert (
        rows(evaluated_df.where("NOT kept"), "domain", "host_rejected")
        == [("spam.test", True)] * 4
    )
    rates = dict(rows(evaluated_df, "domain", "host_failure_rate"))
    assert (
        0.1 < rates["unlucky.test"] < 0.5 < rates["spam.test"] < 40 / 44
        and rates[None] is None
    )


def test_prior_matches_moments_of_host_failure_rates(spark):
    hosts_df = spark.createDataFrame(
        [(100, 10), (100, 20), (100, 30)], "documents int, failures int"
    )
    assert fit_prior(hosts_df) == pytest.approx(
        (0.2, 0.16 * 0.99 / (0.01 - 0.0016) - 1)
    )
    assert fit_prior(hosts_df.limit(1)).strength == 10_000


def test_plan_has_no_python_udfs_and_tokenizes_once(no_documents, monkeypatch):
    monkeypatch.setattr(
        quality, "materialize", lambda df: plans.append(get_executed_plan(df)) or df
    )
    plans = []
    evaluated_df = evaluate_quality(no_documents)
    assert (
        not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(evaluated_df))
        and evaluated_df.isEmpty()
    )
    assert [plan.count("regexp_extract_all(text") for plan in plans] == [2]
