"""Tests for the output of the restaurant jobs, using small synthetic datasets."""

from datetime import datetime

import pytest

from mortise import Source
from mortise.plans.audits.tables import audit_foreign_keys
from mortise.plans.restaurant import changes, identity, inserts, reports, subtotals
from mortise.plans.restaurant.load import restaurant_load
from mortise.plans.restricted_deletes import delete_parents_restrict
from mortise.schemas.restaurant import ORDER_ITEMS, RESERVATIONS
from tests.support.frames import get_physical_plan, collect_sorted_rows, collect_tuples
from tests.support.inputs import NOON, add_file, hours, make_input, make_request

DINNER_TIME = datetime(2025, 8, 22, 19)

TABLES = {
    "diners": [(1, "Ida", "01", None, NOON), (2, "Obi", "02", None, NOON)],
    "menu_items": [
        (1, "Fish", "main", 2200, True, NOON),
        (2, "Juice", "DRINK", 500, True, NOON),
        (3, "Tart", "DESSERT", 1200, False, NOON),
    ],
    "reservations": [(1, 1, DINNER_TIME, 2, "Bookéd", NOON)] * 2,
    "food_orders": [(1, 1, 5, "OPEN", 0, NOON)],
    "order_items": [
        (1, 1, 1, 1, 2200, NOON),
        (2, 1, 2, 1, 500, NOON),
        (2, 1, 2, 1, 500, NOON),
    ],
}


@pytest.fixture
def restaurant(spark, tmp_path):
    """Return a function that writes the base tables plus any extra rows to an input directory."""

    def write_input(**extra_rows: list) -> str:
        names = {*TABLES, *extra_rows}
        return make_input(
            tmp_path, {n: TABLES.get(n, []) + extra_rows.get(n, []) for n in names}
        )

    return write_input


def test_load_writes_tables_quarantine_and_reports_idempotently(
    spark, store, restaurant
):
    input_dir = restaurant(
        diners=[(3, None, "03", None, NOON)],
        food_orders=[(2, 3, None, "PAID", 0, NOON), (3, 1, None, "paid", 77, NOON)],
        order_items=[
            (3, 1, 1, 9, 2200, NOON),
            (4, 2, 1, 1, 2200, NOON),
            (5, 1, 3, -1, 1200, NOON),
            (6, 3, 1, 1, 2**32 - 1, NOON),
            (7, 3, 2, 1, 1, NOON),
            (8, 1, 3, 2**31 - 1, 2**63 - 1, NOON),
        ],
    )
    first_report = collect_sorted_rows(restaurant_load(spark, input_dir, store.root))
    assert (
        collect_sorted_rows(restaurant_load(spark, input_dir, store.root))
        == first_report
    )
    assert ("food_orders", "loaded", 2, 2777) in first_report

    orders = collect_sorted_rows(
        store.read("food_orders"), "id", "status", "subtotal_cents"
    )
    assert orders == [(1, "OPEN", 2700), (3, "PAID", 77)]
    assert collect_sorted_rows(store.read("order_items"), "id") == [(1,), (2,)]
    outcomes = [
        row[1]
        for row in collect_sorted_rows(
            store.read("quarantine/order_items"), "id", "outcome"
        )
    ]
    assert outcomes == [
        "duplicate",
        "orphan",
        "invalid",
        "overflow",
        "overflow",
        "invalid",
    ]
    assert collect_sorted_rows(store.read("reports/reservations_on_day")) == [
        (1, "Ida", DINNER_TIME, 2, "BOOKED")
    ]
    assert collect_tuples(reports.revenue_by_category(spark, store.root)) == [
        ("MAIN", 2200),
        ("DRINK", 500),
    ]


def test_interrupted_load_resumes_unless_input_changed(
    spark, store, restaurant, tmp_path, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    input_dir = restaurant()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("mortise.plans.restaurant.load.order_totals", interrupt)
        restaurant_load(spark, input_dir, store.root)
    assert not store.has("order_items")
    location_before = store.location("diners")

    restaurant_load(spark, input_dir, store.root)
    assert (
        store.location("diners") == location_before
        and store.read("order_items").count() == 2
    )

    add_file(tmp_path / "input", "diners", [(3, "New", "03", None, NOON)])
    assert ("diners", "loaded", 3, None) in collect_sorted_rows(
        restaurant_load(spark, input_dir, store.root)
    )


def test_day_filter_includes_midnight_and_excludes_next_midnight(spark, restaurant):
    timestamps = [
        datetime(2025, 8, 22),
        datetime(2025, 8, 22, 23, 59, 59),
        datetime(2025, 8, 23),
    ]
    input_dir = restaurant(
        reservations=[(n, 2, ts, 1, "CANCELLED") for n, ts in enumerate(timestamps, 2)]
    )
    result = reports.reservations_on_day(spark, input_dir)
    assert collect_sorted_rows(result, "id") == [(1,), (2,), (3,)]
    assert "GreaterThanOrEqual(reserved_at" in get_physical_plan(result)


def test_subtotal_is_stale_after_delete_and_recomputed_on_next_insert(
    spark, restaurant
):
    input_dir = restaurant(
        food_orders=[(2, 1)],
        order_items=[(3, 1, 3, 1, 1200, hours(2)), (4, 2, 1, 1, 100, hours(1))],
        app_requests=[
            make_request(1, "order_items DELETE", row_id=2, sent_at=hours(1)),
            make_request(
                2, "order_items UPDATE", {"qty": 5}, row_id=2, sent_at=hours(1.5)
            ),
            make_request(3, "order_items DELETE", row_id=4, sent_at=hours(0)),
            make_request(
                4, "order_items UPDATE", {"qty": 3}, row_id=4, sent_at=hours(1)
            ),
        ],
    )
    result = subtotals.subtotals_after_line_edits(spark, input_dir)
    assert collect_sorted_rows(result) == [(1, 3400, 3400, False), (2, 100, 300, True)]


def test_refresh_recomputes_full_subtotals_and_rejects_overflow(
    spark, store, restaurant
):
    input_dir = restaurant(
        food_orders=[(2, 2, None, "odd", 7), (3, 2)],
        order_items=[
            (3, 1, 3, 1, 1200, hours(1)),
            (4, 2, 1, 2**31 - 1, 2**63 - 1, hours(1)),
        ],
    )
    result = subtotals.refresh_order_subtotals(
        spark, input_dir, store.root, batch_start=hours(1)
    )
    assert collect_sorted_rows(result) == [
        (1, "refreshed", 3900),
        (2, "refused", 7),
        (3, "untouched", None),
    ]
    assert collect_sorted_rows(store.read("food_orders"))[0] == (
        1,
        1,
        5,
        "OPEN",
        3900,
        NOON,
    )


def test_generated_order_id_propagates_to_lines(spark, store, restaurant):
    def make_order(request_id: int, *items: tuple) -> dict:
        columns = ("menu_item_id", "qty", "unit_price_cents")
        payload = {
            "customer_id": 2,
            "items": [dict(zip(columns, item)) for item in items],
        }
        return make_request(
            request_id, "food_orders INSERT", payload, sent_at=hours(request_id)
        )

    requests = [
        make_order(1, (1, 1, 5), (1, 1, 5)),
        make_order(2, (3, 2, 1200), (1, -1, 0)),
        make_order(3, (9, 1, 5)),
    ]
    requests += [make_order(4, (1, 2**31 - 1, 2**63 - 1)), make_order(5)]
    inserts.insert_orders_with_items(
        spark, restaurant(app_requests=requests), store.root
    )
    assert collect_sorted_rows(store.read("food_orders"))[1:] == [
        (2, 2, None, "OPEN", 2400, hours(2)),
        (3, 2, None, "OPEN", 0, hours(5)),
    ]
    new_lines = collect_sorted_rows(Source(spark, store.root).rows(ORDER_ITEMS))[2:]
    assert new_lines == [(3, 2, 3, 2, 1200, hours(2)), (4, 2, 1, -1, 0, hours(2))]
    assert collect_sorted_rows(
        store.read("quarantine/food_orders"), "request_id", "reasons"
    ) == [
        (1, ["items: a dish twice"]),
        (3, ["menu_item_id: unknown"]),
        (4, ["unit_price_cents: unsigned", "subtotal_cents: unsigned"]),
    ]


def test_invalid_row_rolls_back_entire_statement(spark, store, restaurant):
    reservation = {
        "customer_id": 2,
        "reserved_at": "2025-08-22 19:00:00",
        "party_size": -1,
    }
    requests = [
        make_request(1, "reservations INSERT", reservation, statement_id=1),
        make_request(2, "reservations INSERT", reservation, statement_id=2),
        make_request(
            3, "reservations INSERT", {**reservation, "status": None}, statement_id=1
        ),
    ]
    inserts.insert_reservation_statements(
        spark, restaurant(app_requests=requests * 2), store.root
    )
    reservations = Source(spark, store.root).rows(RESERVATIONS)
    assert collect_sorted_rows(reservations)[1:] == [
        (2, 2, DINNER_TIME, -1, "BOOKED", NOON)
    ]
    quarantined = collect_sorted_rows(
        store.read("quarantine/reservations"), "request_id", "outcome"
    )
    assert quarantined == [(1, "rolled_back"), (3, "invalid")]


def test_updates_modify_only_columns_in_payload(spark, store, restaurant):
    requests = [
        make_request(
            1, "food_orders UPDATE", {"table_number": None}, row_id=1, sent_at=hours(2)
        ),
        make_request(
            2, "food_orders UPDATE", {"status": "paíd", "table_number": 9}, row_id=1
        ),
        make_request(
            3, "food_orders UPDATE", {"status": "VOID"}, row_id=1, sent_at=hours(3)
        ),
        make_request(4, "food_orders UPDATE", {"status": "PAID"}, row_id=8),
    ]
    changes.update_orders_by_key(spark, restaurant(app_requests=requests), store.root)
    assert collect_sorted_rows(store.read("food_orders")) == [
        (1, 1, None, "PAID", 0, NOON)
    ]
    quarantined = collect_sorted_rows(
        store.read("quarantine/food_orders"), "request_id", "outcome"
    )
    assert quarantined == [(3, "invalid"), (4, "missing")]


def test_delete_cascades_to_lines_only_if_order_exists(spark, store, restaurant):
    requests = [make_request(n, "food_orders DELETE", row_id=n) for n in (1, 8)]
    input_dir = restaurant(order_items=[(3, 8, 1, 1, 1, NOON)], app_requests=requests)
    changes.delete_orders_cascade(spark, input_dir, store.root)
    assert store.read("food_orders").isEmpty()
    assert collect_sorted_rows(store.read("order_items"), "id") == [(3,)]


def test_only_parents_without_children_are_deleted(spark, store, restaurant):
    requests = [make_request(n, "diners DELETE", row_id=n) for n in (1, 2, 3)]
    result = delete_parents_restrict(
        spark, restaurant(app_requests=requests), store.root
    )
    outcomes = collect_sorted_rows(result, "row_id", "outcome", "n_references")
    assert outcomes == [(1, "blocked", 2), (2, "deleted", 0), (3, "missing", 0)]
    assert collect_sorted_rows(store.read("diners"), "id") == [(1,)]


def test_diner_rekey_cascades_to_child_tables(spark, store, restaurant):
    requests = [make_request(n, "diners REKEY", row_id=n, new_id=10) for n in (1, 2)]
    changes.update_diner_ids_cascade(
        spark, restaurant(app_requests=requests), store.root
    )
    assert collect_sorted_rows(store.read("diners"), "id") == [(2,), (10,)]
    for child_table in ("reservations", "food_orders"):
        assert collect_sorted_rows(store.read(child_table), "customer_id") == [(10,)]
    assert collect_sorted_rows(store.read("quarantine/diners"), "request_id") == [(2,)]


def test_merging_duplicate_diners_reassigns_their_orders(spark, store, restaurant):
    input_dir = restaurant(
        diners=[
            (3, "A", "0-2", " X@y "),
            (4, "B", "000", "x@Y"),
            (5, "C", "000", "x"),
            (6, "D", "", "x"),
        ],
        food_orders=[(2, 4)],
    )
    assert audit_foreign_keys(spark, input_dir).isEmpty()
    assert collect_sorted_rows(
        identity.merge_duplicate_diners(spark, input_dir, store.root)
    ) == [(2, 2, 0, 1)]
    assert collect_sorted_rows(store.read("diners"), "id") == [(1,), (2,), (5,), (6,)]
    assert collect_sorted_rows(store.read("food_orders"), "id", "customer_id") == [
        (1, 1),
        (2, 2),
    ]
