"""Test approximate aggregations and ML jobs against exact results and held-out sample data."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

from mortise.plans.estate.market import approx_price_quartiles, listing_price_model
from mortise.plans.restaurant.models import (
    dish_recommendations,
    reservation_cancellation_model,
)
from mortise.plans.restaurant.reports import approx_diners_per_dish
from tests.support.documents import stored_listing
from tests.support.frames import collect_sorted_rows, run_sql, collect_tuples
from tests.support.inputs import NOON, make_input

LAST_YEAR = datetime(2024, 6, 1, tzinfo=timezone.utc)


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


def test_approx_distinct_diners_is_within_tolerance_and_ignores_duplicates(
    spark, tmp_path
):
    orders = [(n, n, None, None, None, NOON) for n in range(30000)] + [
        (-1, None),
        (-2, 1),
    ]
    items = [(n, n, 1 if n >= 9 else 2) for n in range(-3, 30000)] + [(-4, 5, None)]
    baseline, with_duplicates = (
        collect_sorted_rows(
            approx_diners_per_dish(
                spark, make_input(input_dir, food_orders=orders, order_items=rows)
            )
        )
        for input_dir, rows in (
            (tmp_path / "once", items),
            (tmp_path / "twice", items[::-1] + items),
        )
    )
    assert baseline == with_duplicates
    assert [row[2] for row in baseline] == [pytest.approx(29991, rel=0.05), 9]


def test_approx_price_quartiles_are_within_rank_tolerance(spark, tmp_path):
    prices = [*range(1, 8001), 0, -1, None, float("nan"), float("inf")]
    rows = [stored_listing(n, price=price) for n, price in enumerate(prices)]
    rows += [
        stored_listing(9001, status="SOLD", price=7),
        stored_listing(9002, address=None),
    ]
    for_sale, sold = collect_sorted_rows(
        approx_price_quartiles(spark, make_input(tmp_path, listings=rows))
    )
    assert for_sale[3:] == (
        8000,
        *(pytest.approx(rank, abs=9) for rank in (2000, 4000, 6000)),
    )
    assert sold[3:] == (1, 7, 7, 7)


def test_price_model_halves_median_baseline_error(spark, store, sample):
    predictions = listing_price_model(spark, sample, store.root).toPandas()
    ((median,),) = collect_tuples(
        run_sql(
            sample,
            """SELECT median(price) FROM listings WHERE status IN ('FOR_SALE', 'SOLD')
            AND price > 0 AND area_sqft > 0 AND created_at < '2025-01-01'""",
        )
    )
    error = np.median(abs(np.log(predictions.predicted_price / predictions.price)))
    assert error < 0.5 * np.median(abs(np.log(median / predictions.price)))


def test_price_model_avoids_target_leakage_and_handles_missing_features(
    spark, store, tmp_path
):
    train_rows = [
        stored_listing(n, area_sqft=n, price=n * 90, created_at=LAST_YEAR)
        for n in range(50, 99)
    ]

    def predict(price: int) -> list[tuple]:
        null_features = dict.fromkeys(["address", "type", "bedrooms", "amenities"])
        test_rows = [
            stored_listing(n, area_sqft=70, price=price, **fields)
            for n, fields in enumerate([{}, null_features])
        ]
        input_dir = make_input(tmp_path / str(price), listings=train_rows + test_rows)
        return collect_sorted_rows(
            listing_price_model(spark, input_dir, store.root), "_id", "predicted_price"
        )

    predictions = predict(1)
    assert predictions == predict(10**9)
    assert [price for _, price in predictions] == pytest.approx([6300, 6300], rel=0.02)


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, store, sample):
    scored = reservation_cancellation_model(spark, sample, store.root).toPandas()
    ranks = scored.probability.rank()
    n_cancelled = scored.cancelled.sum()
    u_statistic = ranks[scored.cancelled].sum() - n_cancelled * (n_cancelled + 1) / 2
    assert u_statistic / (n_cancelled * (len(scored) - n_cancelled)) >= 0.64
    assert scored.probability.mean() == pytest.approx(scored.cancelled.mean(), abs=0.06)


def test_cancellation_probability_defaults_to_half_without_training_data(
    spark, store, tmp_path
):
    visit_time = datetime(2025, 7, 1)
    rows = [(1, None, visit_time, -5, "cancélled", NOON)] * 2 + [
        (2, 1, visit_time, 2, "BOOKED", NOON),
        (3,),
    ]
    scored = reservation_cancellation_model(
        spark, make_input(tmp_path, reservations=rows), store.root
    )
    assert collect_sorted_rows(scored) == [(1, True, 0.5)]


def test_dish_recommendations_outperform_popularity_baseline(spark, sample):
    interactions_sql = """SELECT DISTINCT customer_id, menu_item_id, o.created_at < '2025-09-01', available
        FROM order_items JOIN food_orders o ON o.id = order_id JOIN diners d ON d.id = customer_id
        JOIN menu_items m ON m.id = menu_item_id WHERE o.created_at IS NOT NULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    popularity = Counter()
    for diner, dish, in_training, available in collect_sorted_rows(
        run_sql(sample, interactions_sql)
    ):
        (train if in_training else holdout)[diner].add(dish)
        popularity[dish] += bool(in_training and available)
    for diner, _, dish in collect_tuples(dish_recommendations(spark, sample)):
        recommended[diner].add(dish)

    def recommend_popular(diner: int) -> set:
        return set(
            [dish for dish, _ in popularity.most_common() if dish not in train[diner]][
                :5
            ]
        )

    assert recommended.keys() <= train.keys() and len(recommended) >= len(train) - 1
    hits = sum(bool(recommended[diner] & holdout[diner]) for diner in train)
    assert hits >= 1.2 * sum(
        bool(recommend_popular(diner) & holdout[diner]) for diner in train
    )
