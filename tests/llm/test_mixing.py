"""Test water-filling allocation against hand-computed targets, and seeded document sampling."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tapewatch.llm.mixing import (
    MixRule,
    assign_cyclic_weights,
    allocate_targets,
    mix_documents,
    plan_mix,
)
from tapewatch.session import SHUFFLE_PARTITIONS, temporary_settings
from tests.builders import rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, records, words


def assert_sources_meet_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    for documents in by_source.values():
        sizes, copies = (
            [row[name] for row in documents] for name in ("size", "copies")
        )
        assert sum(sizes) == documents[0]["source_size"]
        sampled_size = sum(row["taken"] for row in documents)
        assert abs(sampled_size - documents[0]["target"]) <= max(sizes) / 2
        assert max(copies) - min(copies) <= 1 and max(copies) <= 3


@pytest.mark.parametrize(
    ("rule", "targets"),
    [
        # Clamping the first source pushes the second over its cap too.
        (MixRule(), [30, 360, 610, 0, 0]),
        (MixRule(budget=60), [30, 20, 10, 0, 0]),
        (MixRule(budget=10**6, max_epochs=1.5), [15, 180, 1_200, 0, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, rule, targets):
    sources = [(0, 10, 3.0), (1, 120, 2.0), (2, 800, 1.0), (3, 70, 0.0), (4, 0, 5.0)]
    sources_df = spark.createDataFrame(
        sources, "source int, source_size bigint, weight double"
    )
    assert [
        row[-1] for row in rows(allocate_targets(sources_df, rule))
    ] == pytest.approx(targets)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    rng = Random(0)
    sources = rng.choices(["giant", "b", "c", None], [18, 2, 8, 2], k=900)
    documents = [
        (n, "w " * rng.randint(0, 40), source) for n, source in enumerate(sources)
    ]
    weights_df = spark.createDataFrame(
        [("giant", 1), ("b", 2), ("c", 3)], "source string, weight int"
    )

    def collect_plan(n_partitions, seed):
        with temporary_settings(spark, {SHUFFLE_PARTITIONS: str(n_partitions)}):
            plan_df = plan_mix(
                make_documents_df(spark, documents, n_partitions),
                weights_df,
                MixRule(seed=seed),
            )
            return sorted(records(plan_df), key=lambda row: row["doc_id"])

    plan = collect_plan(2, seed=1)
    assert_sources_meet_targets(plan)
    expected_copies = {
        ("giant", 0),
        ("giant", 1),
        ("b", 3),
        ("c", 2),
        ("c", 3),
        (None, 0),
    }
    assert {(row["source"], row["copies"]) for row in plan} == expected_copies
    assert collect_plan(9, seed=1) == plan != collect_plan(2, seed=2)


@pytest.mark.parametrize("seed", range(3))
def test_short_documents_fill_remaining_budget(spark, seed):
    documents = [(n, "w " * (5_000 if n < 6 else 1), "a") for n in range(200)]
    weights_df = spark.createDataFrame([("a", 1)], "source string, weight int")
    plan_df = plan_mix(
        make_documents_df(spark, documents),
        weights_df,
        MixRule(budget=5_150, seed=seed),
    )
    assert sum(sampled_size for (sampled_size,) in rows(plan_df, "taken")) == 5_150


def test_plans_all_edge_case_rows_and_preserves_columns_in_copies(odd_documents):
    weights_df = assign_cyclic_weights(odd_documents, (1, 2, 3))
    assert dict(rows(weights_df)) == {"a": 1, "b": 2, "c": 3, "É": 1, None: 2}
    plan = records(plan_mix(odd_documents, weights_df))
    expected_sizes = Counter(
        (doc_id, len(words(text))) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row["doc_id"], row["size"]) for row in plan) == expected_sizes
    assert_sources_meet_targets(plan)

    mixed_df = mix_documents(odd_documents, weights_df)
    assert mixed_df.columns == odd_documents.columns
    expected_counts = Counter(
        (row["doc_id"], "own size") for row in plan for _ in range(row["copies"])
    )
    assert Counter(rows(mixed_df, "doc_id", "size")) == expected_counts


def test_handles_empty_input(no_documents):
    assert plan_mix(no_documents, assign_cyclic_weights(no_documents, [1])).isEmpty()
