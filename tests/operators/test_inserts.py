"""Tests that populate small databases using only inserts. All data is synthetic."""

from datetime import date, datetime

import pytest

from mortise.operators.inserts import ConstraintViolation, insert_rows
from mortise.plans.restaurant.reports import (
    aggregate_category_revenue,
    get_reservations_for_day,
)
from mortise.plans.restaurant.subtotals import order_totals, refresh_subtotals
from mortise.schemas.campus import STUDENTS
from mortise.schemas.restaurant import (
    DINERS,
    FOOD_ORDERS,
    MENU_ITEMS,
    ORDER_ITEMS,
    RESERVATIONS,
    RESTAURANT_TABLES,
)
from tests.support.frames import collect_sorted_rows, collect_tuples


def test_inserts_into_empty_restaurant_tables_produce_expected_reports(spark):
    batches = {
        DINERS: "(1, 'Ida', '01'), (2, 'Obi', '02') t(n, name, phone)",
        MENU_ITEMS: "(5, 'Fish', 'main', 2200), (9, 'Juice', 'DRINK', 500) "
        "t(n, name, category, price_cents)",
        RESERVATIONS: "(1, 2, TIMESTAMP_NTZ '2025-08-22 19:00:00', 4) "
        "t(n, customer_id, reserved_at, party_size)",
        FOOD_ORDERS: "(1, 2) t(n, customer_id)",
        ORDER_ITEMS: "(1, 1, 1, 1, 2200), (2, 1, 2, 1, 500) "
        "t(n, order_id, menu_item_id, qty, unit_price_cents)",
    }
    db = {table: spark.createDataFrame([], table.ddl) for table in RESTAURANT_TABLES}
    for table, values in batches.items():
        db, _ = insert_rows(db, table, spark.sql(f"VALUES {values}"), "n")

    orders_df = refresh_subtotals(db[FOOD_ORDERS], order_totals(db[ORDER_ITEMS]))
    assert collect_sorted_rows(orders_df, "id", "status", "subtotal_cents") == [
        (1, "OPEN", 2700)
    ]
    assert collect_tuples(
        aggregate_category_revenue(db[ORDER_ITEMS], db[MENU_ITEMS])
    ) == [("MAIN", 2200), ("DRINK", 500)]
    reservations_df = get_reservations_for_day(
        db[RESERVATIONS], db[DINERS], date(2025, 8, 22)
    )
    assert collect_tuples(reservations_df) == [
        (1, "Obi", datetime(2025, 8, 22, 19), 4, "BOOKED")
    ]


def test_constraint_violation_fails_batch_only_in_strict_mode(spark):
    db = {STUDENTS: spark.createDataFrame([], STUDENTS.ddl)}
    batch_df = spark.sql(
        "VALUES (1, 'S1', 'A', 'a'), (2, 'S1', 'B', 'b'), (3, 'S3', 'C', 'b') "
        "t(n, student_no, full_name, email)"
    )
    with pytest.raises(ConstraintViolation, match="not unique"):
        insert_rows(db, STUDENTS, batch_df, "n")

    db, rejected_df = insert_rows(db, STUDENTS, batch_df, "n", strict=False, after=70)
    assert collect_sorted_rows(db[STUDENTS], "id", "full_name") == [
        (71, "A"),
        (72, "C"),
    ]
    assert collect_sorted_rows(rejected_df, "n", "outcome") == [(2, "duplicate")]
