"""Test Stupid Backoff scores against a plain Python reference implementation."""

import math
from collections import Counter

import pytest

from tapewatch.llm.backoff import backoff_scores
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents,
    words,
)


def count_ngrams(texts, order):
    counts = Counter()
    for text in texts:
        tokens = words((text or "").lower())
        counts[()] += len(tokens)
        for n in range(1, order + 1):
            counts.update(zip(*(tokens[shift:] for shift in range(n))))
    return counts


def reference_score(text, get_count, order):
    tokens = tuple(words((text or "").lower()))
    log_score = 0.0
    n_backoffs = 0
    for end in range(1, len(tokens) + 1):
        ngram = tokens[max(end - order, 0) : end]
        while ngram and not get_count(ngram):
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        log_score += math.log10(
            get_count(ngram) / get_count(ngram[:-1])
            if ngram
            else 1 / max(get_count(()), 1)
        )
    return len(tokens), n_backoffs, log_score + n_backoffs * math.log10(0.4)


def test_leave_one_out_scores_match_reference_on_edge_cases(odd_documents):
    corpus_counts = count_ngrams([text for _, text, _ in EDGE_CASE_DOCUMENTS], 3)
    expected = []
    for doc_id, text, _ in EDGE_CASE_DOCUMENTS:
        doc_counts = count_ngrams([text], 3)
        *counts, score = reference_score(
            text, lambda ngram: corpus_counts[ngram] - doc_counts[ngram], 3
        )
        expected.append((doc_id, *counts, round(score, 5)))
    scores_df = backoff_scores(
        odd_documents, block_bytes=900, bucket_words=4_000, fan_out=3
    )
    actual = rows(scores_df, "doc_id", "n_words", "n_backoffs", "log10_score")
    assert Counter((*row[:3], round(row[3], 5)) for row in actual) == Counter(expected)


@pytest.mark.parametrize("fan_out", [3, 512])
def test_scores_with_training_corpus_match_hand_computed_values(spark, fan_out):
    training_df = make_documents_df(spark, make_documents("a b c", "A b d", "b"))
    documents_df = make_documents_df(
        spark, make_documents("a b c", "c b d", "a z", None)
    )
    scores = rows(backoff_scores(documents_df, training_df, fan_out=fan_out))
    expected_scores = [
        2 / 7 * 2 / 2 * 1 / 2,
        1 / 7 * (0.4 * 3 / 7) * (0.4 * 1 / 3),
        2 / 7 * (0.16 / 7),
        1,
    ]
    assert [row[:4] for row in scores] == [
        (0, 3, 0, 0),
        (1, 3, 2, 0),
        (2, 2, 2, 1),
        (3, 0, 0, 0),
    ]
    assert [10 ** row[4] for row in scores] == pytest.approx(expected_scores)
    assert (scores[0][5], scores[3][5]) == (pytest.approx(7 ** (1 / 3)), None)


def test_handles_empty_and_blank_corpora(spark, no_documents):
    assert backoff_scores(no_documents, order=1).isEmpty()
    blank_df = make_documents_df(spark, make_documents(" "))
    assert rows(backoff_scores(blank_df, order=2)) == [(0, 0, 0, 0, 0.0, None)]
