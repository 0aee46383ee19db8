"""Batch lookups that serve FIND requests from tables clustered by the lookup key."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from mortise.functions.clock import timestamp_literal, timestamp_ntz_literal
from mortise.functions.money import line_amount
from mortise.operators.ordering import with_row_number
from mortise.plans.layouts import lookup_in_sorted_copy
from mortise.schemas.restaurant import (
    DINERS,
    FOOD_ORDERS,
    MENU_ITEMS,
    ORDER_ITEMS,
    RESERVATIONS,
)
from mortise.schemas.tables import Table
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store

SEASON_START = datetime(2025, 7, 1)
SEASON_END = datetime(2025, 9, 1)


def _get_customer_history(
    source: Source,
    store: Store,
    table: Table,
    time_column: str,
    time_range: tuple[Column, Column],
    detail_columns: tuple[str, ...],
) -> DataFrame:
    customer_ids = source.requested_keys(DINERS, "FIND")
    history = lookup_in_sorted_copy(
        source, store, table, ["customer_id", time_column, "id"], customer_ids
    )
    history = history.filter(
        (col(time_column) >= time_range[0]) & (col(time_column) < time_range[1])
    )
    return with_row_number(
        history.select("id", "customer_id", time_column, *detail_columns),
        ["customer_id"],
        [time_column, "id"],
    )


def customer_reservations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: datetime = SEASON_START,
    end: datetime = SEASON_END,
) -> DataFrame:
    """Look up the requested customers' reservations in ``[start, end)``, in wall-clock time.

    Writes ``reservations`` clustered by customer and time, then queries that copy. Columns: ``id,
    customer_id, reserved_at, party_size, status, position``, numbered per customer by time.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    time_range = timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    detail_columns = "party_size", "status"
    return _get_customer_history(
        source, store, RESERVATIONS, "reserved_at", time_range, detail_columns
    )


def customer_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: datetime = SEASON_START,
    end: datetime = SEASON_END,
) -> DataFrame:
    """Look up the orders that the requested customers placed in ``[start, end)`` (UTC).

    Writes ``food_orders`` clustered by customer and time, then queries that copy. Row numbering is
    distributed across tasks, even for the skewed walk-in account. Columns: ``id, customer_id,
    created_at, status, table_number, position``, numbered per customer by time.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    time_range = timestamp_literal(start), timestamp_literal(end)
    detail_columns = "status", "table_number"
    return _get_customer_history(
        source, store, FOOD_ORDERS, "created_at", time_range, detail_columns
    )


def menu_item_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up all order lines for the requested menu items.

    Writes ``order_items`` clustered by menu item, then queries that copy. Columns: ``id,
    menu_item_id, order_id, qty, unit_price_cents, amount_cents``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    menu_item_ids = source.requested_keys(MENU_ITEMS, "FIND")
    sales = lookup_in_sorted_copy(
        source, store, ORDER_ITEMS, ["menu_item_id", "id"], menu_item_ids
    )
    return sales.select(
        "id", "menu_item_id", "order_id", "qty", "unit_price_cents"
    ).withColumn("amount_cents", line_amount())
