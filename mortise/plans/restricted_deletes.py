"""Delete parent rows with ON DELETE RESTRICT semantics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mortise.operators import referential
from mortise.operators.joins import union_all
from mortise.plans.writing import read_database, write_deletes
from mortise.schemas.campus import COURSES, SECTIONS, TERMS
from mortise.schemas.restaurant import (
    DINERS,
    FOOD_ORDERS,
    MENU_ITEMS,
    ORDER_ITEMS,
    RESERVATIONS,
)
from mortise.schemas.tables import Table
from mortise.session import run_in_parallel
from mortise.sources.scratch import materialize
from mortise.sources.source import open_folders

_PARENT_TABLES = (DINERS, MENU_ITEMS, COURSES, TERMS)
_CHILD_TABLES = (RESERVATIONS, FOOD_ORDERS, ORDER_ITEMS, SECTIONS)


def delete_parents_restrict(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested diners, dishes, courses and terms unless they are still referenced.

    Writes the remaining rows of the four tables; no other row changes. Columns, for every requested
    id: ``table_name, row_id, outcome`` (missing, blocked or deleted) and ``n_references``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    db = read_database(source, *_PARENT_TABLES) | {
        child: source.delivered(child) for child in _CHILD_TABLES
    }

    def validate_table_deletes(table: Table) -> DataFrame:
        # Materialize the keys so that Spark knows their size and can broadcast a small set.
        keys = materialize(source.requested_keys(table, "DELETE"))
        return materialize(referential.validate_deletes(db, table, keys))

    outcomes = run_in_parallel(
        spark,
        {table: partial(validate_table_deletes, table) for table in _PARENT_TABLES},
    )
    deleted_keys = {
        table: referential.get_deleted_keys(df) for table, df in outcomes.items()
    }
    write_deletes(source, store, db, deleted_keys)
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name", "id AS row_id", "outcome", "n_references"
        )
        for table, df in outcomes.items()
    )
