"""Refresh stored order subtotals and detect stale ones.

The subtotal is recomputed from all of an order's lines whenever a line is *inserted*. Updating or
deleting a line does not recompute it, so it can be stale until the next insert.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from mortise.functions.clock import timestamp_literal
from mortise.functions.money import line_amount_decimal
from mortise.operators.documents import parse_valid_documents
from mortise.operators.joins import lookup, union_all
from mortise.schemas.restaurant import FOOD_ORDERS, LINE_EDIT, MAX_CENTS, ORDER_ITEMS
from mortise.sources.rewrite import Rewrite
from mortise.sources.scratch import materialize, materialize_all
from mortise.sources.source import Source, open_folders

AMOUNT_COLUMNS = ("order_id", "qty", "unit_price_cents")


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate batch or streaming lines into ``(order_id, n_lines, total_cents, out_of_range)``.

    A line with a null quantity or price counts as 0. An order is out of range if any line amount
    is negative or the total exceeds ``MAX_CENTS``; a total that overflows 64 bits is null.
    """
    amounts = lines.select("order_id", zeroifnull(line_amount_decimal()).alias("cents"))
    return amounts.groupBy("order_id").agg(
        expr("count(*) AS n_lines"),
        expr("try_cast(sum(cents) AS bigint) AS total_cents"),
        expr(f"bool_or(cents < 0) OR sum(cents) > {MAX_CENTS} AS out_of_range"),
    )


def refresh_subtotals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Update order subtotals from :func:`order_totals` and add an ``outcome`` column.

    The outcome is ``refreshed`` if the subtotal was set, ``untouched`` if the order has no total,
    or ``refused`` if its total is out of range. The last two keep the existing subtotal.
    """
    outcome_expr = """CASE
        WHEN out_of_range THEN 'refused' WHEN NOT out_of_range THEN 'refreshed' ELSE 'untouched'
    END AS outcome"""
    return (
        orders.join(totals.withColumnRenamed("order_id", "id"), "id", "left")
        .withColumn(
            "subtotal_cents", expr("IF(NOT out_of_range, total_cents, subtotal_cents)")
        )
        .selectExpr(*orders.columns, outcome_expr)
    )


def refresh_order_subtotals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_start: datetime = datetime(2025, 9, 1),
) -> DataFrame:
    """Recompute the subtotal of every order with a line sent at or after ``batch_start`` (UTC).

    The total covers all of the order's lines, old and new, so applying a batch is idempotent.
    Writes ``food_orders``. Columns, for every order: ``order_id, outcome, subtotal_cents``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    batch = source.delivered(ORDER_ITEMS).filter(
        col("sent_at") >= timestamp_literal(batch_start)
    )
    lines = source.rows_for(
        ORDER_ITEMS, "order_id", batch.select("order_id"), *AMOUNT_COLUMNS
    )
    totals = materialize(order_totals(lines))
    rewrite = Rewrite.of(source, FOOD_ORDERS, [("id", totals.select("order_id"))])
    rewrite.write(store, refresh_subtotals(rewrite.rows, totals))
    orders = refresh_subtotals(source.rows(FOOD_ORDERS), totals)
    return orders.selectExpr("id AS order_id", "outcome", "subtotal_cents")


def reconcile_order_subtotals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare every order's stored subtotal with the total of its lines (0 if it has none).

    Columns: ``order_id, n_lines, stored_cents, computed_cents, drift_cents``.
    """
    source = Source(spark, input_dir)
    totals = (
        source.rows(ORDER_ITEMS, *AMOUNT_COLUMNS)
        .groupBy("order_id")
        .agg(
            count("*").alias("n_lines"),
            F.sum(line_amount_decimal()).alias("computed_cents"),
        )
    )
    orders = source.rows(FOOD_ORDERS).selectExpr(
        "id AS order_id", "subtotal_cents AS stored_cents"
    )
    return (
        orders.join(totals, "order_id", "left")
        .withColumn("computed_cents", col("computed_cents").cast("bigint"))
        .fillna(0, ["n_lines", "computed_cents"])
        .selectExpr(
            "order_id",
            "n_lines",
            "stored_cents",
            "computed_cents",
            "stored_cents - computed_cents AS drift_cents",
        )
    )


def _read_line_edits(source: Source) -> DataFrame:
    """Return ``(id, edit)``, where ``max(edit)`` gives a line's effective edit.

    A delete is represented as an edit to quantity 0 that takes precedence over all updates.
    """
    updates = source.requests(
        ORDER_ITEMS.name, "UPDATE", "row_id", "sent_at", "payload"
    )
    deletes = source.requests(ORDER_ITEMS.name, "DELETE", "row_id", "sent_at")
    edits = union_all(
        [
            parse_valid_documents(updates, LINE_EDIT).selectExpr(
                "*", "false AS deletes"
            ),
            deletes.selectExpr("*", "0 AS qty", "true AS deletes"),
        ]
    )
    return edits.selectExpr(
        "row_id AS id", "struct(deletes, sent_at, request_id, qty) AS edit"
    )


def _compute_subtotal_deltas(
    edits: DataFrame, lines: DataFrame, last_inserts: DataFrame
) -> DataFrame:
    """Return per-order deltas from edits before the last insert (``seen``) and all (``final``)."""
    edited_lines = lookup(
        lines, edits.select("id").distinct(), "id", "left_semi"
    ).distinct()
    applicable_edits = lookup(edits, edited_lines, "id").filter(
        "edit.sent_at >= sent_at"
    )
    last_seen_edit = "max(IF(edit.sent_at < last_insert, edit, NULL))"
    quantities = (
        lookup(applicable_edits, last_inserts, "order_id")
        .groupBy("id", *AMOUNT_COLUMNS)
        .agg(
            expr(f"coalesce({last_seen_edit}.qty, qty) AS seen"),
            expr("max(edit).qty AS final"),
        )
    )
    deltas = (
        F.sum(
            zeroifnull(line_amount_decimal(qty_column))
            - zeroifnull(line_amount_decimal())
        ).alias(qty_column)
        for qty_column in ("seen", "final")
    )
    return quantities.groupBy("order_id").agg(*deltas)


def subtotals_after_line_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay line inserts, quantity updates and deletes, and flag subtotals that end up stale.

    Events are ordered by ``sent_at``, with inserts first on ties, and a request sent before its
    line was inserted is dropped. ``stored_cents`` is the total just after the order's last insert
    and ``true_cents`` is the final total. Columns, for every order that ever had a line:
    ``order_id, stored_cents, true_cents, stale``.
    """
    source = Source(spark, input_dir)
    totals = (
        source.rows(ORDER_ITEMS, *AMOUNT_COLUMNS, "sent_at")
        .groupBy("order_id")
        .agg(
            F.sum(line_amount_decimal()).alias("cents"),
            F.max("sent_at").alias("last_insert"),
        )
        .join(source.keys(FOOD_ORDERS, "order_id"), "order_id", "left_semi")
    )
    # Replay only the edited lines, as deltas on top of the inserted totals.
    totals, edits = materialize_all(totals, _read_line_edits(source))
    return (
        totals.join(
            _compute_subtotal_deltas(edits, source.delivered(ORDER_ITEMS), totals),
            "order_id",
            "left",
        )
        .fillna(0, ["cents", "seen", "final"])
        .selectExpr(
            "order_id",
            "bigint(cents + seen) AS stored_cents",
            "bigint(cents + final) AS true_cents",
            "seen <> final AS stale",
        )
    )
