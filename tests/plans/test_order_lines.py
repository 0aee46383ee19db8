"""Tests for order line inserts and totals at numeric type limits, using synthetic rows."""

import random
from itertools import permutations

import pytest

from mortise import Source
from mortise.operators.budget import admit_within_budget
from mortise.operators.referential import validate_deletes
from mortise.plans.restaurant import inserts, reports, subtotals
from mortise.plans.restaurant.lines import insert_order_lines
from mortise.schemas.restaurant import MAX_CENTS, MENU_ITEMS, ORDER_ITEMS
from mortise.sources.scratch import materialize
from mortise.streaming.restaurant import stream_hourly_revenue, stream_order_subtotals
from tests.support.frames import get_physical_plan, collect_sorted_rows
from tests.support.inputs import NOON, add_file, hours, make_input, make_request

MAX_QTY = 2**31 - 1
PARENTS = {
    "diners": [(1,)],
    "menu_items": [(n, "Dish", "MAIN") for n in range(1, 5)],
    "food_orders": [(1, 1, 5, "OPEN", 0, NOON)],
    "reservations": [(1, 1, NOON.replace(tzinfo=None))],
}


def test_insert_validates_lines_sequentially_and_updates_subtotals(
    spark, store, tmp_path
):
    cases = [
        ((1, 1, 1, 2200), "accepted", 2200),
        ((1, 2, 1, MAX_CENTS), "overflow", None),
        ((1, 2, 1, 500), "accepted", 2700),
        ((1, 2, 1, MAX_CENTS), "duplicate", None),
        ((1, 3, -1, 5), "invalid", None),
        ((1, 9, 1, 5), "orphan", None),
        ((2, 1, 1, 5), "duplicate", None),
        ((2, 2, 1, MAX_CENTS - 30), "accepted", MAX_CENTS),
        ((3, 2, 0, 0), "overflow", None),
    ]
    existing_lines = [(101, 2, 1, 3, 10, NOON), (102, 3, 1, -1, 10, NOON)]
    lines = (
        existing_lines
        + [(n, *line, hours(2000)) for n, (line, _, _) in enumerate(cases)] * 2
    )
    orders = [(n, 1, 5, "OPEN", 77, NOON) for n in (1, 2, 3)]
    input_dir = make_input(tmp_path, PARENTS, food_orders=orders, order_items=lines)
    for _ in range(2):
        result = insert_order_lines(spark, input_dir, store.root)
    assert collect_sorted_rows(result) == [
        (n, line[0], *expected) for n, (line, *expected) in enumerate(cases)
    ]
    assert collect_sorted_rows(store.read("order_items"), "id") == [
        (0,),
        (2,),
        (7,),
        (101,),
        (102,),
    ]
    assert [row[4] for row in collect_sorted_rows(store.read("food_orders"))] == [
        2700,
        MAX_CENTS,
        77,
    ]
    assert store.read("quarantine/order_items").count() == 6


def test_admit_within_budget_matches_serial_reference(spark, many_tasks):
    rng, rows, expected_ids = random.Random(1), [], []
    for owner in range(60):
        budget = remaining = rng.randint(0, 40)
        admitted_kinds = set()
        for position in range(rng.choice([3, 60])):
            kind = rng.randrange(20)
            amount = rng.randint(0, rng.choice([3, 12, 50]))
            rows.append((len(rows), owner, kind, position, amount, budget))
            if kind not in admitted_kinds and amount <= remaining:
                expected_ids.append(rows[-1][:1])
                admitted_kinds.add(kind)
                remaining -= amount
    schema = "id long, owner long, kind long, turn long, amount long, room long"
    assert (
        collect_sorted_rows(admit_within_budget(spark.createDataFrame(rows, schema)))
        == expected_ids
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (reports.revenue_by_category, "revenue_cents"),
        (reports.revenue_rollup, "revenue_cents"),
        (reports.reservation_spend, "spent_cents"),
        (subtotals.reconcile_order_subtotals, "computed_cents"),
    ],
)
def test_overflowing_orphan_line_does_not_affect_totals(spark, tmp_path, job, column):
    lines = [(1, 1, 1, 1, 500, NOON), (2, 9, 9, MAX_QTY, 2**33, NOON)]
    result = job(spark, make_input(tmp_path, PARENTS, order_items=lines))
    assert set(collect_sorted_rows(result, column)) == {(500,)}


def test_in_range_total_is_correct_when_partial_sums_exceed_long_range(spark, tmp_path):
    total = MAX_QTY * MAX_CENTS
    for signs in sorted(set(permutations([1, 1, -1]))):
        case_dir = tmp_path / str(signs.index(-1))
        input_dir = make_input(case_dir, PARENTS)
        for line_id, sign in enumerate(signs):
            line = (line_id, 1, 1, sign * MAX_QTY, MAX_CENTS, NOON)
            add_file(case_dir / "input", "order_items", [line])
        result = subtotals.subtotals_after_line_edits(spark, input_dir)
        assert collect_sorted_rows(result) == [(1, total, total, False)]
    hourly_revenue = stream_hourly_revenue(spark, input_dir, files_per_batch=1)
    assert collect_sorted_rows(hourly_revenue) == [(NOON, "MAIN", 3, total)]
    order_subtotals = stream_order_subtotals(spark, input_dir, files_per_batch=1)
    assert collect_sorted_rows(order_subtotals) == [(1, 3, total, True)]


def test_append_writes_only_new_rows(spark, store, tmp_path):
    item = {"menu_item_id": 1, "qty": 1, "unit_price_cents": 5}
    requests = [
        make_request(1, "food_orders INSERT", {"customer_id": 1, "items": [item]})
    ]
    lines = [(n, 1, 1, 1, 5, NOON) for n in range(1, 100)]
    input_dir = make_input(tmp_path, PARENTS, order_items=lines, app_requests=requests)
    for _ in range(2):
        inserts.insert_orders_with_items(spark, input_dir, store.root)
    assert collect_sorted_rows(
        spark.read.parquet(store.location("order_items")), "id"
    ) == [(100,)]
    assert Source(spark, store.root).delivered(ORDER_ITEMS).count() == 100


def test_lines_are_filtered_by_semi_join_before_shuffle(spark, tmp_path):
    input_dir = make_input(tmp_path, PARENTS, order_items=[(1, 1, 1, 1, 5, NOON)])
    db = {
        table: Source(spark, input_dir).delivered(table)
        for table in (MENU_ITEMS, ORDER_ITEMS)
    }
    deletes = validate_deletes(db, MENU_ITEMS, materialize(spark.range(2)))
    for result in (deletes, reports.reservation_spend(spark, input_dir)):
        plan_above_scan = get_physical_plan(result).partition("order_items.parquet")[0]
        assert "LeftSemi" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
