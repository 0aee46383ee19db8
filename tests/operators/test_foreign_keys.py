"""Tests for detecting orphaned foreign keys and enforcing them once a parent has the key."""

from mortise.operators.constraints import check_foreign_keys
from mortise.operators.key_log import KeyLog
from mortise.operators.lifetimes import build_history
from mortise.schemas.restaurant import DINERS, ORDER_ITEMS, RESERVATIONS
from mortise.sources.scratch import materialize
from mortise.sources.source import Source
from tests.support.frames import get_physical_plan, collect_sorted_rows
from tests.support.inputs import make_input


def test_all_foreign_keys_are_checked_in_one_scan(spark, many_tasks, tmp_path):
    order_items = [(1, 1, 1), (2, 9, 1), (3, 9, 8), (4, None, 8), (5, None, None)]
    order_items_df = Source(
        spark, make_input(tmp_path, order_items=order_items)
    ).delivered(ORDER_ITEMS)
    parents = {"order_id": spark.range(2), "menu_item_id": spark.range(3)}
    orphans_df = check_foreign_keys(order_items_df, "id", parents)
    assert get_physical_plan(orphans_df).count("FileScan") == 1
    assert collect_sorted_rows(orphans_df) == [
        (2, "order_id", 9),
        (3, "menu_item_id", 8),
        (3, "order_id", 9),
        (4, "menu_item_id", 8),
    ]


def test_orphaned_foreign_key_blocks_delete_only_after_parent_takes_its_key(
    spark, tmp_path
):
    source = Source(
        spark, make_input(tmp_path, diners=[(1,), (2,)], reservations=[(1, 7), (2, 8)])
    )
    db = {table: build_history(source.rows(table)) for table in (DINERS, RESERVATIONS)}
    request_log = [
        (1, "DELETE", 1, None),
        (2, "REKEY", 1, 7),
        (3, "REKEY", 2, 8),
        (4, "DELETE", 8, None),
    ]
    requests = spark.createDataFrame(
        request_log, "request_id bigint, op string, id bigint, new_id bigint"
    )
    requests = requests.selectExpr("*", "request_id AS at", "'diners' AS target")
    outcomes_df = KeyLog(requests, db, [DINERS]).settle(materialize).verdicts
    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(outcomes_df, "request_id", "outcome")
    ]
    assert outcomes == ["accepted", "missing", "accepted", "blocked"]
