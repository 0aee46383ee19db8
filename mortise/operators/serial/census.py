"""Snapshot of the stored rows relevant to a log, built once so iterations never scan the tables."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    to_json,
    when,
)

from mortise.operators.joins import flag_matches, lookup, union_all
from mortise.operators.referential import Database
from mortise.operators.serial import cells
from mortise.schemas.tables import Table
from mortise.sources.scratch import materialize, materialize_all

SNAPSHOT_TIME = 0


def list_referenced_cells(db: Database, steps: DataFrame) -> DataFrame:
    """List each ``cell`` that the steps reference, plus the slots of parents looked up by token."""
    slots = array(*(cells.slot(col("target"), key) for key in ("id", "new_id")))
    step_cells = flatten(array_compact(array(slots, "refs.cell", "claims.text")))
    referenced_cells = materialize(
        steps.select(explode(step_cells).alias("cell")).dropna().distinct()
    )
    token_owners = (
        df.select(
            cells.serialize_unique_key(table, key), cells.slot(table, table.key)
        ).toDF("cell", "row")
        for table, df in db.items()
        for key in table.unique
        if set(key).isdisjoint(fk.column for fk in table.foreign_keys)
    )
    owner_slots = (
        lookup(df, referenced_cells, "cell", "left_semi").selectExpr("row AS cell")
        for df in token_owners
    )
    return materialize(union_all([referenced_cells, *owner_slots]).distinct())


def named_ids(referenced_cells: DataFrame, db: Database) -> Database:
    """Extract each table's ids from the output of :func:`list_referenced_cells`.

    Each result is materialized separately, so small ones are broadcast even if others are large.
    """

    def extract_table_ids(table: Table) -> DataFrame:
        slots = referenced_cells.filter(col("cell").startswith(f"{table.name}/"))
        return slots.select(cells.extract_slot_id(col("cell")).alias(table.key))

    return dict(zip(db, materialize_all(*map(extract_table_ids, db))))


def _merge_equivalent_rows(
    table: Table, df: DataFrame, referenced_ids: Database
) -> DataFrame:
    """Null out foreign keys that the log does not reference, then group and count equivalent rows.

    A row is kept separate if it is referenced (``_named``), or if all parents in one of its unique
    keys are. This operates on numeric ids, so cell strings are only built for the remaining rows.
    """
    df = flag_matches(df, table.key, referenced_ids[table], "_named")
    for fk in table.foreign_keys:
        df = flag_matches(df, fk.column, referenced_ids[fk.parent], "_known")
        df = df.withColumn(fk.column, expr(f"IF(_known, {fk.column}, NULL)"))
        df = df.drop("_known")
    fk_columns = [fk.column for fk in table.foreign_keys]
    conflict_conditions = (
        " AND ".join(
            ["true", *(f"{name} IS NOT NULL" for name in key if name in fk_columns)]
        )
        for key in table.unique
    )
    keep_separate = expr(" OR ".join(["_named", *conflict_conditions]))
    key_columns = dict.fromkeys(
        name for key in [[table.key], *table.unique] for name in key
    )
    masked_keys = [
        when(keep_separate, col(name)).alias(name)
        for name in key_columns
        if name not in fk_columns
    ]
    is_relevant = reduce(or_, map(isnotnull, fk_columns), keep_separate)
    return (
        df.filter(is_relevant)
        .groupBy("_named", *fk_columns, *masked_keys)
        .agg(count("*").alias("n_rows"))
    )


def _summarize_relevant_rows(
    table: Table, df: DataFrame, referenced_cells: DataFrame, referenced_ids: Database
) -> DataFrame:
    df = _merge_equivalent_rows(table, df, referenced_ids)
    flag_columns = [f"_wanted{index}" for index in range(len(table.unique))]
    for key, flag in zip(table.unique, flag_columns):
        df = flag_matches(
            df.withColumn("_text", cells.serialize_unique_key(table, key)),
            "_text",
            referenced_cells,
            flag,
        )

    refs = cells.references(table)
    is_referenced = array(*flag_columns).cast("array<boolean>")
    referenced_claims = F.filter(
        cells.claims(table), lambda _, index: is_referenced[index]
    )
    enriched = df.withColumns(
        {
            "tokens": cells.tokens(referenced_claims, refs["cell"]),
            "ties": cells.ties(refs["cell"], refs),
        }
    )
    slot = when(expr("_named OR size(tokens) > 0"), cells.slot(table, table.key))
    return (
        enriched.withColumn("slot", slot)
        .filter("slot IS NOT NULL OR size(ties) > 0")
        .groupBy("slot", "tokens", "ties")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("row", coalesce("slot", concat(lit(table.name), to_json("ties"))))
    )


def build_initial_snapshot(
    db: Database, referenced_cells: DataFrame, referenced_ids: Database
) -> DataFrame:
    """Return ``(row, born, n_rows, slot, tokens, ties)`` for the stored rows relevant to the log.

    A row is tracked individually if the log references its id or could claim one of its tokens.
    Other rows only contribute to child counts, and children of the same referenced parents are
    aggregated into one entry.
    """
    summaries = materialize_all(
        *(
            _summarize_relevant_rows(table, df, referenced_cells, referenced_ids)
            for table, df in db.items()
        )
    )
    return union_all(summaries).withColumn("born", lit(SNAPSHOT_TIME).cast("bigint"))
