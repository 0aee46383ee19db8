"""Audit orders against their lines, using bucketed tables so repeated audits avoid a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from mortise.functions.money import line_amount_decimal
from mortise.operators.joins import union_all
from mortise.schemas.restaurant import FOOD_ORDERS, ORDER_ITEMS
from mortise.sources.buckets import MAX_CHILDREN, Family
from mortise.sources.source import open_folders


def audit_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile orders with their lines. Both inputs must have the join key ``order_id``."""
    per_dish = lines.groupBy("order_id", "menu_item_id").agg(
        count("*").alias("n"), F.sum(line_amount_decimal()).alias("cents")
    )
    per_order = per_dish.groupBy("order_id").agg(
        expr("sum(n) AS n_lines"),
        expr("count_if(n > 1 AND menu_item_id IS NOT NULL) AS n_repeated_dishes"),
        expr("sum(cents) AS cents"),
    )
    stored_subtotals = orders.selectExpr("order_id", "true AS found", "subtotal_cents")
    return stored_subtotals.join(
        per_order.hint("merge"), "order_id", "full"
    ).selectExpr(
        "order_id",
        "found IS NULL AS orphaned",
        "coalesce(n_lines, 0) AS n_lines",
        "coalesce(n_repeated_dishes, 0) AS n_repeated_dishes",
        "subtotal_cents AS stored_cents",
        "try_cast(coalesce(cents, 0) AS bigint) AS computed_cents",
    )


def audit_bucketed_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_buckets: int | None = None,
    max_lines: int = MAX_CHILDREN,
) -> DataFrame:
    """Audit all orders and lines for orphaned lines, duplicate dishes and subtotal mismatches.

    Writes both tables, co-bucketed, to ``orders_with_lines``, by default with one bucket per
    shuffle partition. The write happens once per input, and the audit then needs no shuffle except
    for orders with more than ``max_lines`` lines. Columns, for every order id in either table:
    ``order_id, orphaned, n_lines, n_repeated_dishes, stored_cents, computed_cents``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed_tables = Family(
        store, "orders_with_lines", "order_id", n_buckets, max_lines
    )
    fingerprint = source.fingerprint([FOOD_ORDERS, ORDER_ITEMS])
    if not bucketed_tables.is_written(fingerprint):
        orders = source.rows(FOOD_ORDERS).withColumnRenamed("id", "order_id")
        bucketed_tables.write(orders, source.rows(ORDER_ITEMS), fingerprint)
    return union_all(audit_orders(*pair) for pair in bucketed_tables.pairs())
