"""Insert lines into existing orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from mortise.functions.clock import timestamp_literal
from mortise.functions.money import line_amount, line_amount_decimal
from mortise.operators import admission
from mortise.operators.budget import admit_within_budget
from mortise.operators.joins import lookup
from mortise.operators.ordering import running_sum
from mortise.plans.restaurant.subtotals import order_totals
from mortise.plans.writing import get_quarantine_name
from mortise.schemas.restaurant import FOOD_ORDERS, MAX_CENTS, MENU_ITEMS, ORDER_ITEMS
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders

OVERFLOW = "overflow"

_ORDER_ITEM_KEY = ["order_id", "menu_item_id"]


def _validate_order_lines(source: Source, batch: DataFrame) -> DataFrame:
    validated = admission.reject_invalid(
        admission.mark_all_accepted(batch), ORDER_ITEMS
    )
    violations = {"amount: unsigned": line_amount_decimal() < 0}
    validated = admission.refuse(validated, admission.INVALID, violations)
    parent_keys = {
        "order_id": source.keys(FOOD_ORDERS),
        "menu_item_id": source.keys(MENU_ITEMS),
    }
    return admission.reject_orphans(validated, parent_keys).withColumn(
        "turn", struct("sent_at", "id")
    )


def _select_accepted_lines(candidates: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Return the accepted lines, each with its order's running ``subtotal_cents``."""
    remaining_budgets = order_totals(stored_lines).selectExpr(
        "order_id", f"IF(out_of_range, -1, {MAX_CENTS} - total_cents) AS room"
    )
    with_budget = materialize(
        lookup(candidates, remaining_budgets, "order_id", "left")
        .withColumns(
            {"room": coalesce("room", lit(MAX_CENTS)), "amount": line_amount()}
        )
        .select(*ORDER_ITEMS.names, "turn", "amount", "room")
    )
    accepted_ids = admit_within_budget(
        with_budget.selectExpr("*", "order_id owner", "menu_item_id kind")
    )
    lines = with_budget.join(accepted_ids, "id")
    lines = running_sum(lines, "used", col("amount"), ["order_id"], ["turn"])
    return lines.withColumn("subtotal_cents", MAX_CENTS - col("room") + col("used"))


def insert_order_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_start: datetime = datetime(2025, 9, 1),
) -> DataFrame:
    """Insert the order lines sent at or after ``batch_start`` (UTC), as if processed serially.

    A line is ``invalid`` if it violates a constraint or has a negative amount, an ``orphan`` if its
    order or menu item is unknown, a ``duplicate`` if the order already has that menu item, and an
    ``overflow`` if the order's total would be out of range. A rejected line does not block others.
    Appends to ``order_items``, quarantines rejected lines, and writes ``food_orders`` with the new
    subtotals. Columns: ``id, order_id, outcome`` and, if accepted, the running ``subtotal_cents``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    lines = source.delivered(ORDER_ITEMS)
    in_batch = col("sent_at") >= timestamp_literal(batch_start)
    validated = materialize(
        _validate_order_lines(source, lines.filter(in_batch).distinct())
    )
    prior_lines = lines.filter(~in_batch)

    affected_orders = admission.accepted(validated).select("order_id").distinct()
    stored_lines = materialize(
        lookup(prior_lines, affected_orders, "order_id", "left_semi").distinct()
    )
    validated = materialize(
        admission.reject_existing_keys(validated, ORDER_ITEMS.unique, stored_lines)
    )
    new_lines = materialize(
        _select_accepted_lines(admission.accepted(validated), stored_lines)
    )

    accepted_keys = new_lines.selectExpr(
        *_ORDER_ITEM_KEY, "turn AS holder", "subtotal_cents"
    )
    validated = lookup(validated, accepted_keys, _ORDER_ITEM_KEY, "left")
    duplicate_check = {"order_id,menu_item_id: not unique": expr("holder < turn")}
    overflow_check = {"subtotal_cents: unsigned": expr("NOT holder <=> turn")}
    validated = admission.refuse(validated, admission.DUPLICATE, duplicate_check)
    validated = admission.refuse(validated, OVERFLOW, overflow_check)

    totals = (
        new_lines.groupBy("order_id").agg(F.max("subtotal_cents")).toDF("id", "total")
    )
    orders = source.rows(FOOD_ORDERS).join(totals, "id", "left")
    orders = orders.withColumn("subtotal_cents", coalesce("total", "subtotal_cents"))
    store.write_all(
        {
            # The stored lines share files with the batch, so they are rewritten as is.
            ORDER_ITEMS.name: prior_lines.union(new_lines.select(*ORDER_ITEMS.names)),
            FOOD_ORDERS.name: orders.drop("total"),
            get_quarantine_name(ORDER_ITEMS.name): admission.refused(validated).select(
                *ORDER_ITEMS.names, "outcome", "reasons"
            ),
        }
    )
    return validated.select(
        "id", "order_id", "outcome", *admission.null_unless_accepted("subtotal_cents")
    )
