"""Table-wide checks for relational constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    when,
)

from mortise.functions.text import match_enum_member
from mortise.operators.joins import flag_matches, lookup
from mortise.schemas.tables import Table
from mortise.sources.scratch import materialize

_MAX_BIGINT = 2**63 - 1


class RowRule(NamedTuple):
    """A row-level validation rule. ``broken`` is true for rows that violate it."""

    column: str
    name: str
    broken: Column


def _is_out_of_range(column: str, minimum: int | None, maximum: int | None) -> Column:
    bounds = {"<": minimum, ">": maximum}
    return expr(
        " OR ".join(
            f"`{column}` {op} {bound}"
            for op, bound in bounds.items()
            if bound is not None
        )
    )


def not_null_rules(table: Table) -> list[RowRule]:
    """Return NOT NULL rules for required columns. Empty strings and zero are valid."""
    return [
        RowRule(column.name, "required", isnull(column.name))
        for column in table.columns
        if not column.nullable
    ]


def length_rules(table: Table) -> list[RowRule]:
    """Return maximum length rules for string columns, measured in code points."""
    return [
        RowRule(column.name, "max_length", char_length(column.name) > column.max_length)
        for column in table.columns
        if column.max_length is not None
    ]


def enum_rules(table: Table) -> list[RowRule]:
    """Return enum membership rules, which ignore case and accents."""
    return [
        RowRule(
            column.name,
            "enum",
            isnotnull(column.name)
            & isnull(match_enum_member(col(column.name), column.one_of)),
        )
        for column in table.columns
        if column.one_of
    ]


def value_rules(table: Table) -> list[RowRule]:
    """Return rules for CHECK constraints, numeric ranges and unsigned type bounds."""
    rules = [
        RowRule(check.column, check.rule, ~expr(check.condition))
        for check in table.checks
    ]
    for column in table.columns:
        name = column.name
        if column.minimum is not None or column.maximum is not None:
            rules.append(
                RowRule(
                    name,
                    "range",
                    _is_out_of_range(name, column.minimum, column.maximum),
                )
            )
        if column.unsigned_bits:
            max_value = min(2**column.unsigned_bits - 1, _MAX_BIGINT)
            rules.append(
                RowRule(name, "unsigned", _is_out_of_range(name, 0, max_value))
            )
    return rules


def row_rules(table: Table) -> list[RowRule]:
    """Return all row-level rules for a table."""
    return (
        not_null_rules(table)
        + length_rules(table)
        + enum_rules(table)
        + value_rules(table)
    )


def check_rows(df: DataFrame, key: str, rules: Sequence[RowRule]) -> DataFrame:
    """Return ``(row_id, column_name, rule, bad_value)`` for every rule violation.

    Uses a plain filter, so Parquet statistics can prune row groups with no violations.
    """
    violations = (
        when(
            rule.broken,
            expr(
                f"struct('{rule.column}' AS column_name, '{rule.name}' AS rule, "
                f"CAST(`{rule.column}` AS string) AS bad_value)"
            ),
        )
        for rule in rules
    )
    return (
        df.filter(reduce(or_, (rule.broken for rule in rules)))
        .select(col(key).alias("row_id"), inline(array(*violations)))
        .filter("rule IS NOT NULL")
    )


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return ``(row_id, n_copies)`` for every duplicate primary key."""
    return df.groupBy(key).count().toDF("row_id", "n_copies").filter("n_copies > 1")


def check_unique(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``(row_id, group_size, first_id)`` for all rows with duplicate values in ``columns``.

    Rows with the same ``key`` do not conflict, and rows with a null in any of the columns are
    ignored. The table is shuffled once to find duplicate values; only their rows are then counted.
    """
    keyed = df.select(col(key).alias("row_id"), *columns).dropna()
    id_bounds = F.min("row_id").alias("first_id"), F.max("row_id").alias("last_id")
    duplicates = materialize(
        keyed.groupBy(*columns).agg(*id_bounds).filter("first_id < last_id")
    )
    members = lookup(keyed, duplicates, columns).select("row_id", "first_id").distinct()
    group_sizes = members.groupBy("first_id").agg(count("*").alias("group_size"))
    return lookup(members, group_sizes, "first_id").select(
        "row_id", "group_size", "first_id"
    )


def check_foreign_keys(
    df: DataFrame, key: str, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``(row_id, column_name, missing_id)`` for every non-null foreign key with no parent.

    ``parent_keys`` maps each foreign key column to its parent's distinct keys. ``df`` is read once.
    """
    df = df.select(key, *parent_keys)
    for column, keys in parent_keys.items():
        flagged = flag_matches(df, column, keys, "_found")
        df = flagged.withColumn(column, when(~col("_found"), col(column))).drop(
            "_found"
        )
    orphans = df.dropna(how="all", subset=list(parent_keys))
    missing_keys = orphans.unpivot(key, list(parent_keys), "column_name", "missing_id")
    return missing_keys.dropna(subset="missing_id").withColumnRenamed(key, "row_id")


def normalize_enum_values(df: DataFrame, table: Table) -> DataFrame:
    """Normalize enum values to their declared spelling, leaving unmatched values unchanged."""
    return df.withColumns(
        {
            column.name: coalesce(
                match_enum_member(col(column.name), column.one_of), column.name
            )
            for column in table.columns
            if column.one_of and column.name in df.columns
        }
    )
