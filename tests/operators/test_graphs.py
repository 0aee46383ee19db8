"""Tests for connected components and first-come allocation against sequential implementations."""

import random
from collections import Counter

import pytest

from mortise.operators import components, first_come
from tests.support.frames import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_label_clusters_matches_union_find(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 50)
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(300, n) for n in range(300, 400)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(100)]

    labels = list(range(620))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    sizes = Counter(labels)

    members_df = spark.range(620).selectExpr("id", "id AS node")
    clusters_df = components.label_clusters(
        members_df, spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(clusters_df) == [
        (n, label, sizes[label]) for n, label in enumerate(labels)
    ]


def test_graph_without_edges_has_no_components(spark):
    assert components.connected_components(
        spark.createDataFrame([], "a string, b string")
    ).isEmpty()


def assert_matches_serial_allocation(spark, requests: list[tuple[str, ...]]) -> None:
    allocated, expected_losers = set(), []
    for claimant, tokens in enumerate(requests):
        if allocated.isdisjoint(tokens):
            allocated.update(tokens)
        else:
            expected_losers.append((claimant,))
    claims = [
        (claimant, token)
        for claimant, tokens in enumerate(requests)
        for token in tokens
    ]
    result_df = first_come.losing_claimants(
        spark.createDataFrame(claims, "claimant bigint, token string")
    )
    assert collect_sorted_rows(result_df) == expected_losers


def test_acceptance_alternates_along_long_conflict_chain(spark):
    assert_matches_serial_allocation(
        spark, [(f"number {n // 2}", f"mail {(n + 1) // 2}") for n in range(3001)]
    )


def test_overlapping_claims_and_hot_tokens_are_allocated_in_order(spark):
    rng = random.Random(2)
    overlapping = [
        (f"number {n // 3 + rng.randrange(2)}", f"mail {n // 4}") for n in range(200)
    ]
    skewed = [
        (f"number {rng.randrange(90)}", rng.choice(["hot", f"own {n}"]))
        for n in range(99)
    ]
    assert_matches_serial_allocation(spark, overlapping + skewed + [("alone",)])


def test_simple_conflicts_are_resolved_without_python_fallback(spark, monkeypatch):
    monkeypatch.setattr(first_come, "_winners_by_scan", pytest.fail)
    assert_matches_serial_allocation(
        spark, [("a", "b"), ("a", "c"), ("c", "d"), ("e", "b"), ("f",)]
    )
