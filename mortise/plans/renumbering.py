"""Reassign keys across entire databases so that two sites' databases can be merged."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from mortise.operators import referential
from mortise.operators.joins import union_all
from mortise.operators.keys import assign_ids, get_max_id
from mortise.plans.campus.staff import STAFF_PAYLOADS, read_staff
from mortise.plans.writing import write_database
from mortise.schemas.campus import CAMPUS_TABLES
from mortise.schemas.restaurant import RESTAURANT_TABLES
from mortise.schemas.tables import Table
from mortise.sources.scratch import materialize_all
from mortise.sources.source import open_folders
from mortise.sources.store import Store

_TABLES = RESTAURANT_TABLES + CAMPUS_TABLES
_PARENTS = tuple(
    dict.fromkeys(fk.parent for table in _TABLES for fk in table.foreign_keys)
)


def _list_key_values(db: referential.Database) -> DataFrame:
    """Return all values of the parents' primary keys and the foreign keys that reference them."""
    return union_all(
        db[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS id",
        )
        for parent in _PARENTS
        for table, column in referential.key_columns(db, parent)
    )


def _write_key_map(
    store: Store, table: Table, rows: DataFrame, first_id: int
) -> DataFrame:
    key_map = assign_ids(
        rows.select(table.key).toDF("old_id"), first_id - 1, ["old_id"], "new_id"
    )
    return store.write(f"key_maps/{table.name}", key_map)


def renumber_parent_keys(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_id: int = 10**12,
) -> DataFrame:
    """Renumber every parent table and cascade the new ids to all eleven foreign keys.

    Each table's rows keep their order and get consecutive ids starting at ``first_id``, or just
    above the highest key in use if that is greater. Orphaned foreign keys are left unchanged, so
    they can never match a newly assigned id.

    Writes the twelve tables, plus each parent's old-to-new id map under ``key_maps/``. Columns, per
    primary and foreign key: ``table_name, column_name, n_rewritten, n_dangling, last_id``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    staff = materialize_all(*(read_staff(source, table) for table in STAFF_PAYLOADS))
    staff = dict(zip(STAFF_PAYLOADS, staff))
    landed = [table for table in _TABLES if table.landed]
    existing_keys = _list_key_values(
        staff | {table: source.delivered(table) for table in landed}
    )
    first_id = max(first_id, get_max_id(existing_keys) + 1)

    db = staff | {table: source.rows(table) for table in landed}
    key_maps = store.side_by_side(
        {
            table: partial(_write_key_map, store, table, db[table], first_id)
            for table in _PARENTS
        }
    )
    for parent, key_map in key_maps.items():
        db |= referential.apply_rekeys(db, parent, key_map)

    new_id = when(col("id") >= first_id, col("id"))
    return (
        _list_key_values(write_database(store, db))
        .groupBy("table_name", "column_name")
        .agg(
            count(new_id).alias("n_rewritten"),
            count_if(col("id") < first_id).alias("n_dangling"),
            F.max(new_id).alias("last_id"),
        )
    )
