"""Incrementally update the restaurant's orders and revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from mortise.functions.clock import utc_hour
from mortise.functions.money import line_amount_decimal
from mortise.operators import admission
from mortise.operators.joins import lookup, filter_by_key_ranges
from mortise.operators.merge import get_latest_values, update_by_key
from mortise.plans.restaurant.changes import EDITABLE_COLUMNS, screen_order_edits
from mortise.plans.restaurant.reports import normalize_dish_categories
from mortise.plans.restaurant.subtotals import AMOUNT_COLUMNS, order_totals
from mortise.schemas.requests import APP_REQUESTS
from mortise.schemas.restaurant import (
    DINERS,
    FOOD_ORDERS,
    MENU_ITEMS,
    ORDER_ITEMS,
    RESERVATIONS,
)
from mortise.sources.source import open_folders, select_requests
from mortise.streaming.references import ForeignKeyEnforcer
from mortise.streaming.runner import FILES_PER_BATCH, process_available_batches
from mortise.streaming.tables import BatchTable


def stream_order_subtotals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate streaming order lines into subtotals, handling late and duplicate lines.

    Line ids and totals are kept in Spark's state store, so each batch processes only the affected
    orders and upserts them into ``order_subtotals``. An order is flagged if a line's amount is
    negative or the total overflows. Columns, for every known order with a line: ``order_id,
    n_lines, subtotal_cents, out_of_range``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    lines_df = source.stream(ORDER_ITEMS, files_per_batch).select("id", *AMOUNT_COLUMNS)
    totals_df = order_totals(lines_df.dropDuplicates(["id"]))
    totals_df = totals_df.withColumnRenamed("total_cents", "subtotal_cents")
    subtotals_table = BatchTable(store, "order_subtotals", key=["order_id"]).create(
        totals_df
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders_df = filter_by_key_ranges(
            source.keys(FOOD_ORDERS, "order_id"), "order_id", batch_df
        )
        subtotals_table.write(batch_df.join(orders_df, "order_id"), batch_id)

    process_available_batches(
        totals_df, store, subtotals_table.name, upsert_batch, "update"
    )
    return subtotals_table.read()


def _aggregate_hourly_revenue(lines_df: DataFrame, menu_df: DataFrame) -> DataFrame:
    # State keeps the decimal sum, so an hourly total can recover from a temporary bigint overflow.
    revenue = zeroifnull(F.sum(line_amount_decimal())).try_cast("bigint")
    return (
        lookup(lines_df, normalize_dish_categories(menu_df), "menu_item_id")
        .dropDuplicates(["id"])
        .groupBy("hour_start", "category")
        .agg(count("*").alias("n_lines"), revenue.alias("revenue_cents"))
    )


def stream_hourly_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally aggregate revenue by UTC hour and menu category, including late order lines.

    Each batch upserts the affected hours into ``hourly_revenue``. Columns: ``hour_start,
    category, n_lines, revenue_cents``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    lines_df = source.stream(ORDER_ITEMS, files_per_batch).select(
        "id",
        "menu_item_id",
        "qty",
        "unit_price_cents",
        utc_hour("sent_at").alias("hour_start"),
    )
    revenue_df = _aggregate_hourly_revenue(lines_df, source.rows(MENU_ITEMS))
    revenue_table = BatchTable(
        store, "hourly_revenue", key=["hour_start", "category"]
    ).create(revenue_df)
    process_available_batches(
        revenue_df, store, revenue_table.name, revenue_table.write, "update"
    )
    return revenue_table.read()


def stream_order_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply streaming partial order updates, using last-write-wins per column by *send* time.

    State tracks which update set each column, so a stale update that arrives late has no effect.
    ``food_orders`` is initialized from the input table, and each batch is merged into it. Columns,
    for every updated order: ``id, status, table_number, updated_at``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    requests_df = source.stream(APP_REQUESTS, files_per_batch)
    edits_df = screen_order_edits(
        select_requests(requests_df, FOOD_ORDERS.name, "UPDATE")
    )
    changes_df = get_latest_values(
        admission.accepted(edits_df), "id", EDITABLE_COLUMNS
    ).drop("n_edits")

    original_df = source.rows(FOOD_ORDERS)
    initial_df = original_df.withColumn("updated_at", lit(None).cast("timestamp"))
    orders_table = BatchTable(store, FOOD_ORDERS.name, key=["id"]).create(initial_df)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = filter_by_key_ranges(original_df, "id", batch_df)
        updated_df = update_by_key(
            candidates_df, batch_df, "id", EDITABLE_COLUMNS, how="inner"
        )
        orders_table.write(
            updated_df.withColumnRenamed("edited_at", "updated_at"), batch_id
        )

    process_available_batches(
        changes_df, store, orders_table.name, merge_batch, "update"
    )
    updated_orders_df = orders_table.read().filter("updated_at IS NOT NULL")
    return updated_orders_df.select("id", *EDITABLE_COLUMNS, "updated_at")


def stream_late_parents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest diners, reservations, orders and order lines while enforcing referential integrity.

    Rows that violate a row-level constraint are quarantined. Valid rows are buffered until their
    parents (a diner, or an order and a menu item) are stored, so the lines of a buffered order are
    buffered too. The menu is static. Each row is appended to its table once, regardless of arrival
    order. Columns: ``table_name, id, outcome`` (stored, waiting or invalid) and ``waits_for``, the
    unresolved foreign key column of a waiting row.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    enforcer = ForeignKeyEnforcer(
        source, store, [DINERS, RESERVATIONS, FOOD_ORDERS, ORDER_ITEMS]
    )
    enforcer.run(files_per_batch)
    return enforcer.outcomes()
