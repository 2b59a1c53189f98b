"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from tapewatch.llm import simhash
from tapewatch.llm.simhash import SimHashRule, link_fingerprints, plan_pools
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents,
    generate_text,
    words,
)


def reference_fingerprint(text):
    tokens = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(values, radius=4):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_groups(documents):
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, _ in documents
    ]
    values = {value for _, value in fingerprints}
    components = find_connected_components(values, find_pairs_within_radius(values))
    for doc_id, value in fingerprints:
        members = [
            n
            for n, other in fingerprints
            if other in components[value] and n is not None
        ]
        yield doc_id, f"{value:016x}", min(members, default=None)


def test_groups_and_deduplicates_edge_case_documents(odd_documents):
    groups = rows(simhash.find_near_duplicate_groups(odd_documents))
    assert Counter(groups) == Counter(expected_groups(EDGE_CASE_DOCUMENTS))
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    dropped = Counter(EDGE_CASE_DOCUMENTS) - Counter(
        rows(deduplicated_df, "doc_id", "text", "source")
    )
    assert [doc_id for doc_id, _, _ in dropped.elements()] == [
        13,
        14,
        17,
        20,
        None,
        None,
    ]


def test_groups_near_duplicates_but_not_unrelated_documents(spark):
    original = generate_text(0, 3_000)
    variants = [
        original.upper(),
        original.replace("\n", " \t"),
        f"{original} and a few more words",
    ]
    documents = make_documents(generate_text(1, 3_000), original, *variants)
    groups = rows(
        simhash.find_near_duplicate_groups(make_documents_df(spark, documents))
    )
    assert groups == list(expected_groups(documents))
    assert [row[2] for row in groups] == [0, 1, 1, 1, 1]


@pytest.mark.parametrize("pool_size", [10, 10_000])
def test_tiling_and_pooling_preserve_components_with_fewer_edges(
    spark, tiny_slices, pool_size
):
    rng, values = Random(0), {0, -1, 15, -(2**63)}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
            values.add(value - 2**63)
    values.update(123_456_789 ^ 1 << a ^ 1 << b for a, b in combinations(range(25), 2))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    rule = SimHashRule(tile_size=10, block_size=64, pool_size=pool_size)
    edges = rows(link_fingerprints(fingerprints_df, rule))
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_radius(values)
    )
    assert len(edges) < len(find_pairs_within_radius(values)) / 5


@pytest.mark.parametrize("block_size", [1, 5, 100])
def test_popcount_pruning_keeps_pairs_at_exact_radius(spark, block_size):
    chain = [2**popcount - 1 for popcount in range(0, 64, 4)] + [-1]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in chain], "fingerprint bigint"
    )
    edges = rows(
        link_fingerprints(
            fingerprints_df, SimHashRule(tile_size=2, block_size=block_size)
        )
    )
    assert len(edges) == len(chain) - 1
    assert find_connected_components(chain, edges)[0] == set(chain)


def test_pools_bound_comparisons_per_fingerprint():
    rule = SimHashRule()
    assert plan_pools(100_000, rule) == ([0], 1)
    for count in (10**7, 10**9, 10**11):
        masks, num_pools = plan_pools(count, rule)
        assert len(masks) * count / num_pools < 600_000
        differences = (
            sum(1 << n for n in Random(n).sample(range(64), 4)) for n in range(2_000)
        )
        assert all(
            any(mask & difference == 0 for mask in masks) for difference in differences
        )


def test_empty_input_returns_no_groups(no_documents):
    assert simhash.find_near_duplicate_groups(no_documents).isEmpty()
