"""Reservation and revenue reports. Input rows are read as is, without validation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    rank,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    unix_micros,
    zeroifnull,
)

from mortise.functions.clock import (
    duration_to_micros,
    utc_month,
    timestamp_ntz_to_micros,
)
from mortise.functions.money import line_amount_decimal
from mortise.functions.text import fold_case_and_accents
from mortise.operators.baskets import find_frequent_pairs
from mortise.operators.joins import lookup
from mortise.operators.timeline import join_next_event
from mortise.schemas.restaurant import (
    DINERS,
    FOOD_ORDERS,
    MENU_ITEMS,
    ORDER_ITEMS,
    RESERVATIONS,
)
from mortise.sources.scratch import materialize
from mortise.sources.source import Source

REPORT_DAY = date(2025, 8, 22)

# A sketch keeps 2**12 hashes: it is exact up to that many diners and within about 1.6% beyond.
_SKETCH_BITS = 12
_AMOUNT_COLUMNS = ("qty", "unit_price_cents")


def get_reservations_for_day(
    reservations: DataFrame, diners: DataFrame, day: date
) -> DataFrame:
    """Join the reservations for one calendar day to their customers' names."""
    day_reservations = reservations.filter(to_date("reserved_at") == day)
    with_names = lookup(
        day_reservations, diners.selectExpr("id AS customer_id", "name"), "customer_id"
    )
    return with_names.select("id", "name", "reserved_at", "party_size", "status")


def reservations_on_day(
    spark: SparkSession, input_dir: str, *, day: date = REPORT_DAY
) -> DataFrame:
    """List one day's reservations, regardless of status, with each customer's name.

    The day runs from midnight to midnight in the restaurant's local time. Reservations with no
    matching customer are excluded. Columns: ``id, name, reserved_at, party_size, status``.
    """
    source = Source(spark, input_dir)
    reservations = source.rows(
        RESERVATIONS, "customer_id", "reserved_at", "party_size", "status"
    )
    return get_reservations_for_day(reservations, source.rows(DINERS), day)


def normalize_dish_categories(menu: DataFrame) -> DataFrame:
    """Return ``(menu_item_id, category)``, with the category in upper case without accents."""
    return menu.select(
        col("id").alias("menu_item_id"),
        fold_case_and_accents(col("category")).alias("category"),
    )


def aggregate_category_revenue(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Sum order line revenue per menu category, pre-aggregating by dish before the join."""
    per_dish = lines.groupBy("menu_item_id").agg(
        F.sum(line_amount_decimal()).alias("cents")
    )
    return (
        per_dish.join(normalize_dish_categories(menu), "menu_item_id")
        .groupBy("category")
        .agg(F.sum("cents").cast("bigint").alias("revenue_cents"))
        .orderBy(desc_nulls_last("revenue_cents"), "category")
    )


def revenue_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the revenue of all order lines per menu category, in descending order.

    Lines count at the price charged, regardless of order status. Category grouping is case- and
    accent-insensitive. Columns: ``category, revenue_cents``.
    """
    source = Source(spark, input_dir)
    lines = source.rows(ORDER_ITEMS, "menu_item_id", *_AMOUNT_COLUMNS)
    return aggregate_category_revenue(lines, source.rows(MENU_ITEMS))


def revenue_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report total and paid revenue by month, category and dish, with subtotals.

    ``level`` is the number of rolled-up columns, from 0 for a dish to 3 for the grand total.
    ``month`` is the order's creation month in UTC. Columns: ``level, month, category,
    menu_item_id, n_orders, revenue_cents, paid_cents``.
    """
    source = Source(spark, input_dir)
    orders = (
        source.rows(FOOD_ORDERS)
        .filter("created_at IS NOT NULL")
        .select(
            col("id").alias("order_id"),
            utc_month("created_at").alias("month"),
            (fold_case_and_accents(col("status")) == "PAID").alias("paid"),
        )
    )
    order_dishes = (
        source.rows(ORDER_ITEMS, "order_id", "menu_item_id", *_AMOUNT_COLUMNS)
        .groupBy("order_id", "menu_item_id")
        .agg(zeroifnull(F.sum(line_amount_decimal())).alias("cents"))
    )
    order_dishes = lookup(
        order_dishes, normalize_dish_categories(source.rows(MENU_ITEMS)), "menu_item_id"
    )

    # Each order now has at most one row per menu item. Flagging its first row overall and its
    # first row per category turns the distinct order counts at every level into plain sums.
    order_window = Window.partitionBy("order_id").orderBy("category")
    ranked = order_dishes.join(orders, "order_id").withColumns(
        {
            "place": row_number().over(order_window),
            "category_starts": rank().over(order_window),
        }
    )
    rollup_columns = ("month", "category", "menu_item_id")
    per_dish = ranked.groupBy(*rollup_columns).agg(
        expr("count(*) AS with_dish"),
        expr("count_if(place = category_starts) AS with_category"),
        expr("count_if(place = 1) AS with_anything"),
        expr("sum(cents) AS revenue_cents"),
        expr("sum(IF(paid, cents, 0)) AS paid_cents"),
    )
    n_orders_expr = """CASE grouping_id()
        WHEN 0 THEN sum(with_dish) WHEN 1 THEN sum(with_category) ELSE sum(with_anything)
    END AS n_orders"""
    totals = per_dish.rollup(*rollup_columns).agg(
        expr("bit_count(grouping_id()) AS level"),
        expr(n_orders_expr),
        expr("bigint(sum(revenue_cents)) AS revenue_cents"),
        expr("bigint(sum(paid_cents)) AS paid_cents"),
    )
    return totals.select(
        "level", *rollup_columns, "n_orders", "revenue_cents", "paid_cents"
    )


def reservation_spend(
    spark: SparkSession, input_dir: str, *, visit_hours: float = 3.0
) -> DataFrame:
    """Match each reservation to the order placed on that visit and report the amount spent.

    The match is the customer's first order between the reserved time, interpreted as UTC, and
    ``visit_hours`` later. Columns: ``reservation_id, order_id, wait_seconds, spent_cents``; the
    last three are null if no order matches.
    """
    source = Source(spark, input_dir)
    reservations = source.rows(RESERVATIONS, "customer_id", "reserved_at").withColumn(
        "time", timestamp_ntz_to_micros(col("reserved_at"))
    )
    orders = source.rows(FOOD_ORDERS).withColumn("time", unix_micros("created_at"))
    tolerance_micros = duration_to_micros(timedelta(hours=visit_hours))
    matched = materialize(
        join_next_event(reservations, orders, "customer_id", tolerance_micros)
    )
    totals = (
        source.rows_for(
            ORDER_ITEMS, "order_id", matched.select("event_id"), *_AMOUNT_COLUMNS
        )
        .groupBy(col("order_id").alias("event_id"))
        .agg(F.sum(line_amount_decimal()).alias("cents"))
    )
    return lookup(matched, totals, "event_id", "left").selectExpr(
        "id AS reservation_id",
        "event_id AS order_id",
        f"wait DIV {duration_to_micros(timedelta(seconds=1))} AS wait_seconds",
        "IF(event_id IS NULL, NULL, coalesce(bigint(cents), 0)) AS spent_cents",
    )


def dishes_ordered_together(
    spark: SparkSession, input_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Find pairs of dishes that co-occur in at least ``min_orders`` orders.

    ``lift`` is the ratio of observed co-occurrence to that expected by chance. Very large orders
    are counted in full. Columns: ``item_a, item_b, n_orders, lift``.
    """
    lines = Source(spark, input_dir).delivered(ORDER_ITEMS)
    pairs = find_frequent_pairs(lines.select("order_id", "menu_item_id"), min_orders)
    return pairs.withColumnRenamed("n_baskets", "n_orders")


def approx_diners_per_dish(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct customers who ordered each dish in each UTC month.

    Each task emits one fixed-size theta sketch per dish and month. A sketch depends only on the
    set of customers, so lines need no deduplication. Columns: ``menu_item_id, month,
    approx_diners``.
    """
    source = Source(spark, input_dir)
    lines = source.delivered(ORDER_ITEMS).select("order_id", "menu_item_id").dropna()
    orders = (
        source.rows(FOOD_ORDERS, "customer_id", "created_at")
        .dropna()
        .select(
            col("id").alias("order_id"),
            "customer_id",
            utc_month("created_at").alias("month"),
        )
    )
    estimate = theta_sketch_estimate(theta_sketch_agg("customer_id", _SKETCH_BITS))
    return (
        lookup(lines, orders, "order_id")
        .groupBy("menu_item_id", "month")
        .agg(estimate.alias("approx_diners"))
    )
