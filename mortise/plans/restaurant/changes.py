"""Update, delete and rekey stored restaurant rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mortise.operators import admission, referential
from mortise.operators.constraints import enum_rules, normalize_enum_values
from mortise.operators.joins import lookup, union_all
from mortise.operators.merge import get_latest_values, update_by_key
from mortise.plans.writing import (
    read_database,
    rekey_table,
    validate_delete_requests,
    write_deletes,
    write_edits,
)
from mortise.schemas.restaurant import (
    DINERS,
    FOOD_ORDERS,
    ORDER_EDIT,
    ORDER_ITEMS,
    RESERVATIONS,
)
from mortise.sources.rewrite import Rewrite
from mortise.sources.scratch import materialize
from mortise.sources.source import open_folders

EDITABLE_COLUMNS = tuple(field.name for field in ORDER_EDIT)


def screen_order_edits(requests: DataFrame) -> DataFrame:
    """Validate partial order updates from a batch or a stream, setting ``id`` to the order id."""
    violations = {
        f"{rule.column}: {rule.name}": rule.broken for rule in enum_rules(FOOD_ORDERS)
    }
    validated = admission.judge_payloads(requests, ORDER_EDIT)
    validated = admission.refuse(validated, admission.INVALID, violations)
    return normalize_enum_values(validated, FOOD_ORDERS).withColumn("id", col("row_id"))


def update_orders_by_key(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge partial updates into the orders, using last-write-wins per column.

    An omitted field leaves its column unchanged, while a null table number clears it. An update
    with any invalid value is rejected entirely. Writes ``food_orders`` and its quarantine. Columns,
    for every order: ``id, status, table_number, n_updates``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    validated = screen_order_edits(source.requests(FOOD_ORDERS.name, "UPDATE"))
    validated = materialize(
        admission.reject_missing(validated, "id", source.keys(FOOD_ORDERS))
    )
    changes = get_latest_values(admission.accepted(validated), "id", EDITABLE_COLUMNS)
    rewrite = Rewrite.of(source, FOOD_ORDERS, [("id", changes.select("id"))])
    updated = update_by_key(rewrite.rows, changes, "id", EDITABLE_COLUMNS)
    write_edits(store, rewrite, updated, validated)
    orders = update_by_key(source.rows(FOOD_ORDERS), changes, "id", EDITABLE_COLUMNS)
    return orders.selectExpr(
        "id", *EDITABLE_COLUMNS, "coalesce(n_edits, 0) AS n_updates"
    )


def delete_orders_cascade(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested orders and cascade to their lines.

    Deleting an unknown order is a no-op, even if orphan lines reference it. Writes the remaining
    rows of ``food_orders`` and ``order_items``. Columns, for every deleted row: ``table_name,
    row_id, order_id``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    db = read_database(source, FOOD_ORDERS, ORDER_ITEMS)
    deleted_keys = referential.get_deleted_keys(
        validate_delete_requests(source, db, FOOD_ORDERS)[FOOD_ORDERS]
    )
    write_deletes(source, store, db, {FOOD_ORDERS: deleted_keys})

    lines = source.delivered(ORDER_ITEMS).select("id", "order_id")
    deleted_rows = {
        FOOD_ORDERS: deleted_keys.withColumn("order_id", col("id")),
        ORDER_ITEMS: lookup(
            lines, deleted_keys.toDF("order_id"), "order_id", "left_semi"
        ).distinct(),
    }
    return union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "id AS row_id", "order_id")
        for table, df in deleted_rows.items()
    )


def update_diner_ids_cascade(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update customer ids and cascade to every reservation and order that references them.

    Writes the three tables, and writes unapplied requests to the diners' quarantine.
    Columns, for every changed row: ``table_name, row_id, old_key, new_key``, where ``row_id`` is
    the row's id before the change.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    key_map = rekey_table(source, store, DINERS, RESERVATIONS, FOOD_ORDERS)
    db = {
        table: source.delivered(table) for table in (DINERS, RESERVATIONS, FOOD_ORDERS)
    }
    key_references = union_all(
        db[table].selectExpr(
            f"'{table.name}' AS table_name", "id AS row_id", f"{column} AS old_key"
        )
        for table, column in referential.key_columns(db, DINERS)
    )
    changed = lookup(key_references, key_map, "old_key")
    return changed.select("table_name", "row_id", "old_key", "new_key").distinct()
