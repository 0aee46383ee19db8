"""Insert the diners, reservations and orders sent by the applications.

Each job returns one row per request. Accepted rows get consecutive ids in arrival order,
starting after the table's maximum id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    posexplode,
    transform,
)

from mortise.functions.money import line_amount_decimal
from mortise.operators import admission
from mortise.operators.admission import null_unless_accepted, is_accepted
from mortise.operators.joins import flag_matches, lookup
from mortise.operators.keys import assign_ids, get_max_id
from mortise.plans.writing import (
    append_accepted,
    append_rows,
    get_quarantine_name,
    get_rejected_requests,
    screen_inserts,
)
from mortise.schemas.restaurant import (
    DINERS,
    FOOD_ORDERS,
    MAX_CENTS,
    MENU_ITEMS,
    NEW_DINER,
    NEW_ORDER,
    NEW_RESERVATION,
    ORDER_ITEMS,
    RESERVATIONS,
)
from mortise.sources.scratch import materialize
from mortise.sources.source import open_folders


def insert_diners(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new customers, accepting or rejecting each one independently.

    An omitted ``created_at`` defaults to the time sent, while an explicit null is rejected. Writes
    ``diners`` and its quarantine. Columns: ``request_id, accepted, id, name, phone, email,
    created_at``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    validated = screen_inserts(
        source.requests(DINERS.name, "INSERT"), DINERS, NEW_DINER
    )
    results = append_accepted(source, store, DINERS, materialize(validated))
    return results.select(
        "request_id",
        is_accepted().alias("accepted"),
        *null_unless_accepted(*DINERS.names),
    )


def insert_reservation_statements(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply multi-row reservation inserts, treating each statement as atomic.

    A row is ``invalid`` if it violates a constraint or matches no diner; the other rows of its
    statement are then ``rolled_back``. Writes ``reservations`` and quarantines all rows of failed
    statements. Columns: ``request_id, statement_id, outcome, id, customer_id, reserved_at,
    party_size, status``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    requests = source.requests(RESERVATIONS.name, "INSERT")
    validated = admission.reject_orphans(
        screen_inserts(requests, RESERVATIONS, NEW_RESERVATION),
        {"customer_id": source.keys(DINERS)},
        outcome=admission.INVALID,
    )
    validated = admission.roll_back_statements(materialize(validated), "statement_id")
    return append_accepted(source, store, RESERVATIONS, validated).select(
        "request_id",
        "statement_id",
        "outcome",
        *null_unless_accepted(
            "id", "customer_id", "reserved_at", "party_size", "status"
        ),
    )


def screen_orders(requests: DataFrame) -> DataFrame:
    """Validate new orders against row-level rules, and set ``items`` and ``subtotal_cents``."""
    items = coalesce("items", array())
    orders = screen_inserts(requests, FOOD_ORDERS, NEW_ORDER).withColumns(
        {
            "items": items,
            "amounts": transform(
                items,
                lambda item: line_amount_decimal(item["qty"], item["unit_price_cents"]),
            ),
        }
    )
    total = (
        "aggregate(amounts, CAST(0 AS decimal(38,0)), (total, cents) -> total + cents)"
    )
    violations = {
        "items: a dish twice": "size(array_distinct(items.menu_item_id)) < size(items)",
        "unit_price_cents: unsigned": (
            f"exists(items.unit_price_cents, cents -> cents NOT BETWEEN 0 AND {MAX_CENTS})"
        ),
        "amount: unsigned": "array_min(amounts) < 0",
        "subtotal_cents: unsigned": f"{total} > {MAX_CENTS}",
    }
    validated = admission.refuse(
        orders,
        admission.INVALID,
        {reason: expr(condition) for reason, condition in violations.items()},
    )
    return validated.withColumn("subtotal_cents", expr(total).try_cast("bigint")).drop(
        "amounts"
    )


def explode_order_items(orders: DataFrame, *columns: str) -> DataFrame:
    """Explode ``items`` into rows, each with its request, position (``place``) and ``columns``."""
    order_columns = ("request_id", "sent_at", *columns)
    exploded = orders.select(*order_columns, posexplode("items").alias("place", "item"))
    return exploded.select(*order_columns, "place", "item.*")


def insert_orders_with_items(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new orders, accepting or rejecting each order and its lines atomically.

    The customer and all menu items must exist, no menu item may repeat, and all prices, amounts and
    the total must be between 0 and ``MAX_CENTS``. Orders are stored as OPEN with their total, and
    their lines reference the generated order id. Appends to ``food_orders`` and ``order_items``,
    and quarantines rejected requests. Columns: ``request_id, accepted, order_id, n_items,
    first_item_id, subtotal_cents``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    validated = materialize(screen_orders(source.requests(FOOD_ORDERS.name, "INSERT")))
    menu_item_ids = source.keys(MENU_ITEMS, "menu_item_id")
    orphan_items = lookup(
        explode_order_items(admission.accepted(validated)),
        menu_item_ids,
        "menu_item_id",
        "left_anti",
    )
    validated = flag_matches(
        validated,
        "request_id",
        orphan_items.select("request_id").distinct(),
        "off_menu",
    )
    validated = admission.refuse(
        validated, admission.ORPHAN, {"menu_item_id: unknown": col("off_menu")}
    )
    validated = materialize(
        admission.reject_orphans(validated, {"customer_id": source.keys(DINERS)})
    )

    orders = admission.assign_accepted_ids(
        validated, get_max_id(source.delivered(FOOD_ORDERS)), "request_id", "order_id"
    )
    accepted_orders = admission.accepted(orders)
    lines = assign_ids(
        explode_order_items(accepted_orders, "order_id"),
        get_max_id(source.delivered(ORDER_ITEMS)),
        ["request_id", "place"],
    )
    new_rows = {
        FOOD_ORDERS: accepted_orders.withColumnRenamed("order_id", "id"),
        ORDER_ITEMS: lines,
    }
    quarantine = {
        get_quarantine_name(FOOD_ORDERS.name): get_rejected_requests(validated)
    }
    append_rows(source, store, new_rows, quarantine)

    first_items = lines.groupBy("request_id").agg(F.min("id").alias("first_item_id"))
    return (
        orders.join(first_items, "request_id", "left")
        .withColumn("n_items", array_size("items"))
        .select(
            "request_id",
            is_accepted().alias("accepted"),
            *null_unless_accepted(
                "order_id", "n_items", "first_item_id", "subtotal_cents"
            ),
        )
    )
