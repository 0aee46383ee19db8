"""Load the restaurant database from raw rows."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from mortise.operators import admission
from mortise.operators.joins import flag_matches
from mortise.plans.loading import LOADED, DatabaseLoad
from mortise.plans.restaurant.reports import (
    REPORT_DAY,
    aggregate_category_revenue,
    get_reservations_for_day,
)
from mortise.plans.restaurant.subtotals import order_totals
from mortise.schemas.restaurant import (
    DINERS,
    FOOD_ORDERS,
    MENU_ITEMS,
    ORDER_ITEMS,
    RESERVATIONS,
    RESTAURANT_TABLES,
)
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store

OVERFLOW = "overflow"


def _load_orders_and_lines(load: DatabaseLoad) -> None:
    """Load orders and lines. Lines are validated first, since each order stores their total."""
    if load.resume(FOOD_ORDERS, ORDER_ITEMS):
        return
    orders = load.screen(FOOD_ORDERS)
    lines = admission.refuse(
        admission.mark_all_accepted(load.source.rows(ORDER_ITEMS)),
        admission.INVALID,
        {"amount: unsigned": expr("qty < 0 AND unit_price_cents > 0")},
    )
    lines = load.screen(
        ORDER_ITEMS, lines, pending={FOOD_ORDERS: admission.accepted(orders)}
    )
    lines = admission.refuse_duplicates(lines, ORDER_ITEMS.unique, ORDER_ITEMS.key)

    totals = materialize(order_totals(admission.accepted(lines)))
    subtotals = totals.filter("NOT out_of_range").selectExpr(
        "order_id AS id", "total_cents"
    )
    load.write(
        FOOD_ORDERS,
        orders.join(subtotals, "id", "left")
        .withColumn("subtotal_cents", coalesce("total_cents", "subtotal_cents"))
        .drop("total_cents"),
    )
    overflow_order_ids = materialize(totals.filter("out_of_range").select("order_id"))
    lines = flag_matches(lines, "order_id", overflow_order_ids, "too_large")
    lines = admission.refuse(
        lines, OVERFLOW, {"subtotal_cents: unsigned": col("too_large")}
    )
    load.write(ORDER_ITEMS, lines.drop("too_large"))


def load_restaurant(source: Source, store: Store) -> DatabaseLoad:
    """Write the five tables and their quarantines, parent tables first."""
    load = DatabaseLoad(source, store, "restaurant", RESTAURANT_TABLES)
    load.load_together(DINERS, MENU_ITEMS)
    store.side_by_side(
        {
            RESERVATIONS: partial(load.load, RESERVATIONS),
            FOOD_ORDERS: partial(_load_orders_and_lines, load),
        }
    )
    return load


def restaurant_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    day: date = REPORT_DAY
) -> DataFrame:
    """Build the restaurant database from raw rows, enforcing all of its constraints.

    A row is ``loaded`` unless it fails row-level validation (``invalid``), references a row that
    was not loaded (``orphan``), repeats a menu item in its order (``duplicate``), or is a line of
    an order whose total is out of range (``overflow``). Orders with lines store their total.

    Writes the five tables, registered in the catalog, a quarantine for each, and under
    ``reports/`` the reservations for ``day`` and the revenue by category. Columns: ``table_name,
    outcome, n_rows, subtotal_cents``, where ``subtotal_cents`` is summed over the loaded orders.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    load = load_restaurant(source, store)
    counts = load.finish()

    db = load.loaded
    store.write_all(
        {
            "reports/reservations_on_day": get_reservations_for_day(
                db[RESERVATIONS], db[DINERS], day
            ),
            "reports/revenue_by_category": aggregate_category_revenue(
                db[ORDER_ITEMS], db[MENU_ITEMS]
            ),
        }
    )
    total_cents = db[FOOD_ORDERS].agg(F.sum("subtotal_cents")).first()[0]
    is_loaded_orders = (col("table_name") == FOOD_ORDERS.name) & (
        col("outcome") == LOADED
    )
    return counts.withColumn(
        "subtotal_cents", when(is_loaded_orders, lit(total_cents).cast("bigint"))
    )
