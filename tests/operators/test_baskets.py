"""Tests for co-occurrence counts and the recommendations based on them."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from mortise.operators import baskets, recommend
from tests.support.frames import assert_same_rows, collect_sorted_rows


def random_basket_items(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    large_basket = [(0, item) for item in range(28)]
    return large_basket + [
        (rng.randrange(60), int(rng.expovariate(0.15))) for _ in range(300)
    ]


def group_by_basket(basket_items: list[tuple]) -> dict[int, set]:
    grouped = defaultdict(set)
    for basket, item in basket_items:
        grouped[basket].add(item)
    return grouped


@pytest.mark.parametrize("items_per_shelf", [4, 1024])
def test_frequent_pairs_are_independent_of_chunk_size(
    spark, monkeypatch, items_per_shelf
):
    monkeypatch.setattr(baskets, "ITEMS_PER_SHELF", items_per_shelf)
    basket_items = random_basket_items(seed=1)
    itemsets = group_by_basket(basket_items).values()
    item_counts = Counter(item for items in itemsets for item in items)
    pair_counts = Counter(
        pair for items in itemsets for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, n * len(itemsets) / item_counts[a] / item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    df = spark.createDataFrame(
        [*basket_items, (None, 1), (99, None)], "basket bigint, item bigint"
    )
    assert_same_rows(collect_sorted_rows(baskets.find_frequent_pairs(df, 3)), expected)


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    large_basket_df = spark.range(50_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(100_000).selectExpr(
        "id DIV 2 AS basket", "id % 50000 AS item"
    )
    pairs_df = baskets.find_frequent_pairs(
        large_basket_df.union(two_item_baskets_df), 3
    )
    assert collect_sorted_rows(pairs_df.groupBy("n_baskets").count()) == [(3, 25_000)]


def test_both_strategies_agree_and_recommend_only_unseen_offered_items(
    spark, monkeypatch
):
    interactions = [*random_basket_items(seed=2), (70, 29), (71, 500)]
    offered = {item for item in range(32) if item % 5}
    history = spark.createDataFrame(interactions, "user bigint, item bigint")
    catalogue = spark.createDataFrame(
        [(item, item in offered or None) for item in range(32)],
        "item bigint, offered boolean",
    )
    matrix_result = collect_sorted_rows(recommend.recommend(history, catalogue, 5))
    monkeypatch.setattr(recommend, "MAX_MATRIX_ITEMS", 0)
    assert (
        collect_sorted_rows(recommend.recommend(history, catalogue, 5)) == matrix_result
    )

    recommended = group_by_basket([(user, item) for user, _, item in matrix_result])
    seen = group_by_basket([row for row in interactions if row[1] < 32])
    assert recommended.keys() == seen.keys()
    for user, items in recommended.items():
        assert items <= offered - seen[user] and len(items) == min(
            5, len(offered - seen[user])
        )
