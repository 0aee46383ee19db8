"""Tests that serial replay handles stored rows by numeric ID, building string keys for only a few."""

from mortise.operators.serial.census import _merge_equivalent_rows
from mortise.operators.serial.replay import (
    by_first_id,
    get_table_final_states,
    apply_final_states_to_stored,
)
from mortise.schemas.restaurant import FOOD_ORDERS, MENU_ITEMS, ORDER_ITEMS
from tests.support.frames import get_physical_plan, collect_sorted_rows


def lines(spark, count: int):
    return spark.range(count).selectExpr(
        "id", "id DIV 2 AS order_id", "id % 2 AS menu_item_id"
    )


def test_equivalent_child_rows_are_merged_before_building_string_keys(spark):
    referenced_ranges = {ORDER_ITEMS: (9, 10), FOOD_ORDERS: (1, 2), MENU_ITEMS: (0, 1)}
    ids = {table: spark.range(*bounds) for table, bounds in referenced_ranges.items()}
    merged_df = _merge_equivalent_rows(ORDER_ITEMS, lines(spark, 1000), ids)
    assert collect_sorted_rows(
        merged_df, "id", "order_id", "menu_item_id", "n_rows"
    ) == [
        (2, 1, 0, 1),
        (9, None, None, 1),
        (None, 1, None, 1),
        (None, None, 0, 499),
    ]


def test_rekeys_and_cascades_apply_to_stored_rows_without_string_keys(spark):
    changes = [
        ("food_orders", "food_orders/0", 50, False),
        ("food_orders", "food_orders/1", 1, True),
        ("food_orders", "#2", 0, True),
        ("order_items", "order_items/5", 5, True),
    ]
    schema = "target string, row string, last_id bigint, deleted boolean"
    final_states_df = spark.createDataFrame(changes, schema)
    states_by_table = {
        t: by_first_id(get_table_final_states(t, final_states_df))
        for t in (ORDER_ITEMS, FOOD_ORDERS, MENU_ITEMS)
    }
    remaining_df = apply_final_states_to_stored(
        ORDER_ITEMS, lines(spark, 6), states_by_table
    )
    assert collect_sorted_rows(remaining_df) == [(0, 50, 0), (1, 50, 1), (4, 2, 0)]
    assert "concat(" not in get_physical_plan(
        remaining_df
    ) and "hashpartitioning" not in get_physical_plan(remaining_df)
