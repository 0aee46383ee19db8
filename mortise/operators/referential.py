"""Deletes and key changes that preserve referential integrity.

A database is a mapping from tables to DataFrames. Nothing is modified in place: the operators
return new DataFrames for the affected tables.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from mortise.operators.joins import flag_matches, lookup, union_all
from mortise.schemas.tables import ForeignKey, OnDelete, Table

Database = Mapping[Table, DataFrame]

MISSING = "missing"
BLOCKED = "blocked"
DELETED = "deleted"


def references_to(db: Database, parent: Table) -> Iterator[tuple[Table, ForeignKey]]:
    """Yield the child table and foreign key for each reference to ``parent`` in ``db``."""
    for child in db:
        yield from ((child, fk) for fk in child.foreign_keys if fk.parent is parent)


def count_children(
    keys: DataFrame, db: Database, parent: Table, on_delete: OnDelete, output_col: str
) -> DataFrame:
    """Add ``output_col``: the number of references to each key with the ``on_delete`` action.

    Child tables may contain duplicate rows. Only rows that reference one of ``keys`` are shuffled.
    """

    def find_references(child: Table, column: str) -> DataFrame:
        parent_keys = keys.select(parent.key).toDF(column)
        child_rows = lookup(
            db[child].select(child.key, column), parent_keys, column, "left_semi"
        )
        return (
            (child_rows.distinct() if child.feed else child_rows)
            .select(column)
            .toDF(parent.key)
        )

    references = [
        find_references(child, fk.column)
        for child, fk in references_to(db, parent)
        if fk.on_delete is on_delete
    ]
    if not references:
        return keys.withColumn(output_col, lit(0).cast("bigint"))
    counts = union_all(references).groupBy(parent.key).agg(count("*").alias(output_col))
    return keys.join(counts, parent.key, "left").fillna(0, output_col)


def validate_deletes(db: Database, table: Table, keys: DataFrame) -> DataFrame:
    """Check whether the row for each of the distinct ``keys`` can be deleted.

    Returns the key, the ``outcome`` (missing, blocked or deleted) and ``n_references``, the number
    of rows that restrict the delete.
    """
    reference_counts = count_children(
        keys.toDF(table.key), db, table, OnDelete.RESTRICT, "n_references"
    )
    flagged = flag_matches(
        reference_counts, table.key, db[table].select(table.key), "_found"
    )
    outcome_sql = (
        f"CASE WHEN NOT _found THEN '{MISSING}' WHEN n_references > 0 THEN '{BLOCKED}' "
        f"ELSE '{DELETED}' END AS outcome"
    )
    return flagged.selectExpr(table.key, outcome_sql, "n_references")


def get_deleted_keys(outcomes: DataFrame) -> DataFrame:
    """Return the keys that :func:`validate_deletes` marked as deleted."""
    return outcomes.filter(f"outcome = '{DELETED}'").select(outcomes.columns[0])


def find_cascade_targets(
    db: Database, deleted_keys: Mapping[Table, DataFrame]
) -> dict[Table, list[tuple[str, DataFrame]]]:
    """Map each table the deletes can affect to the ``(column, keys)`` pairs selecting its rows."""
    targets = {table: [(table.key, keys)] for table, keys in deleted_keys.items()}
    for parent, keys in deleted_keys.items():
        for child, fk in references_to(db, parent):
            if fk.on_delete is not OnDelete.RESTRICT:
                targets.setdefault(child, []).append((fk.column, keys))
    return targets


def apply_deletes(
    db: Database, deleted_keys: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Delete the rows matching ``deleted_keys`` and apply CASCADE or SET NULL to their children.

    The keys must have passed :func:`validate_deletes`. Returns only the tables that can change.
    """
    updated_tables = {
        table: lookup(db[table], keys, table.key, "left_anti")
        for table, keys in deleted_keys.items()
    }
    for parent, keys in deleted_keys.items():
        for child, fk in references_to(db, parent):
            child_rows = updated_tables.get(child, db[child])
            column = fk.column
            if fk.on_delete is OnDelete.CASCADE:
                if any(references_to(db, child)):
                    raise ValueError(
                        f"A cascade cannot pass through {child.name} to its children."
                    )
                updated_tables[child] = lookup(
                    child_rows, keys.toDF(column), column, "left_anti"
                )
            elif fk.on_delete is OnDelete.SET_NULL:
                flagged = flag_matches(child_rows, column, keys, "_gone")
                updated_tables[child] = flagged.withColumn(
                    column, when(~col("_gone"), col(column))
                )
    return {
        table: df.select(*db[table].columns) for table, df in updated_tables.items()
    }


def validate_rekeys(requests: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to ``(request_id, row_id, new_id)`` requests, null if valid.

    All changes apply simultaneously, so only the earliest request for a row is eligible. Its new
    key must not be in ``existing_keys`` or be claimed by an earlier eligible request.
    """

    def get_first_request_ids(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(column).agg(F.min("request_id").alias(f"_first_for_{column}"))

    flagged = flag_matches(requests, "row_id", existing_keys, "_found")
    flagged = lookup(
        flagged, get_first_request_ids(requests, "row_id"), "row_id", "left"
    )
    eligible = flagged.filter("_found AND request_id = _first_for_row_id")
    checked = lookup(
        flag_matches(flagged, "new_id", existing_keys, "_taken"),
        get_first_request_ids(eligible, "new_id"),
        "new_id",
        "left",
    )
    reason_sql = """CASE
        WHEN NOT _found THEN 'no such row'
        WHEN request_id > _first_for_row_id THEN 'an earlier request names this row'
        WHEN new_id IS NULL THEN 'no new id'
        WHEN _taken THEN 'the new id is in use'
        WHEN request_id > _first_for_new_id THEN 'an earlier request wants the new id'
    END AS reason"""
    return checked.selectExpr(*requests.columns, reason_sql)


def key_columns(db: Database, table: Table) -> list[tuple[Table, str]]:
    """List the primary key column of ``table``, then every foreign key column referencing it."""
    return [
        (table, table.key),
        *((child, fk.column) for child, fk in references_to(db, table)),
    ]


def replace_keys(df: DataFrame, column: str, key_map: DataFrame) -> DataFrame:
    """Remap ``column`` using the ``(old, new)`` pairs in ``key_map``, keeping unmapped values."""
    mapped = lookup(df, key_map.toDF(column, "_new_key"), column, "left")
    return mapped.withColumn(column, coalesce("_new_key", column)).select(*df.columns)


def apply_rekeys(
    db: Database, table: Table, key_map: DataFrame
) -> dict[Table, DataFrame]:
    """Update the table's keys and every reference to them. Returns the tables that can change."""
    updated_tables: dict[Table, DataFrame] = {}
    for target, column in key_columns(db, table):
        updated_tables[target] = replace_keys(
            updated_tables.get(target, db[target]), column, key_map
        )
    return updated_tables
