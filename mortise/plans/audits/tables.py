"""Audits of the restaurant and campus tables. Duplicate rows are reported once."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from mortise.functions.text import match_enum_member
from mortise.operators import constraints
from mortise.operators.joins import union_all
from mortise.plans.campus.staff import read_staff
from mortise.schemas.campus import CAMPUS_TABLES
from mortise.schemas.restaurant import RESTAURANT_TABLES
from mortise.schemas.tables import Attribute, Table
from mortise.session import run_in_parallel
from mortise.sources.source import Source

ALL_TABLES = RESTAURANT_TABLES + CAMPUS_TABLES
LANDED_TABLES = tuple(table for table in ALL_TABLES if table.landed)


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"'{table.name}' AS table_name", "*")


def _find_rule_violations(
    source: Source, get_rules: Callable[[Table], list[constraints.RowRule]]
) -> DataFrame:
    return union_all(
        _with_table_name(
            table, constraints.check_rows(source.delivered(table), table.key, rules)
        )
        for table in LANDED_TABLES
        if (rules := get_rules(table))
    ).distinct()


def audit_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every null in a required column. Empty strings and zeros are not treated as null.

    Columns: ``table_name, row_id, column_name``.
    """
    violations = _find_rule_violations(
        Source(spark, input_dir), constraints.not_null_rules
    )
    return violations.select("table_name", "row_id", "column_name")


def audit_value_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """List out-of-range values, negatives in unsigned columns, and terms ending before they start.

    Columns: ``table_name, row_id, column_name, rule`` (range, unsigned or date_order) and
    ``bad_value``.
    """
    return _find_rule_violations(Source(spark, input_dir), constraints.value_rules)


def audit_text_lengths(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the strings that exceed their column's maximum length, measured in code points.

    Columns: ``table_name, row_id, column_name, n_chars, max_chars``.
    """
    max_length_entries = ", ".join(
        f"'{table.name}.{column.name}', {column.max_length}"
        for table in LANDED_TABLES
        for column in table.columns
        if column.max_length is not None
    )
    return _find_rule_violations(
        Source(spark, input_dir), constraints.length_rules
    ).selectExpr(
        "table_name",
        "row_id",
        "column_name",
        "char_length(bad_value) AS n_chars",
        f"map({max_length_entries})[table_name || '.' || column_name] AS max_chars",
    )


def audit_enum_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the distinct raw category and status values, with the enum member each one maps to.

    Columns: ``table_name, raw_value, stored_value, n_rows, first_id``. A null ``stored_value``
    means that the raw value is rejected.
    """
    source = Source(spark, input_dir)

    def profile_enum_column(table: Table, column: Attribute) -> DataFrame:
        values = source.rows(table, column.name).toDF("id", "raw_value").dropna()
        return values.groupBy("raw_value").agg(
            match_enum_member(col("raw_value"), column.one_of).alias("stored_value"),
            count("*").alias("n_rows"),
            F.min("id").alias("first_id"),
        )

    return union_all(
        _with_table_name(table, profile_enum_column(table, column))
        for table in LANDED_TABLES
        for column in table.columns
        if column.one_of
    )


def audit_primary_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find primary key violations: ids that occur more than once in a feed.

    Columns: ``table_name, row_id, n_copies``.
    """
    source = Source(spark, input_dir)
    return union_all(
        _with_table_name(
            table, constraints.check_primary_key(source.delivered(table), table.key)
        )
        for table in LANDED_TABLES
        if table.feed
    )


def audit_unique_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every row in each group of duplicates on a single-column or composite unique key.

    Columns: ``table_name, key_name, row_id, group_size, first_id``.
    """
    source = Source(spark, input_dir)

    def find_duplicates(table: Table, key: tuple[str, ...]) -> DataFrame:
        duplicates = constraints.check_unique(source.delivered(table), table.key, key)
        return _with_table_name(
            table, duplicates.selectExpr(f"'{','.join(key)}' AS key_name", "*")
        )

    checks = [(table, key) for table in LANDED_TABLES for key in table.unique]
    return union_all(
        run_in_parallel(
            spark, {check: partial(find_duplicates, *check) for check in checks}
        ).values()
    )


def audit_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every orphaned reference across all eleven foreign keys.

    A reference is satisfied if the parent id exists, even if the parent row violates other rules.
    Columns: ``table_name, row_id, column_name, missing_id``.
    """
    source = Source(spark, input_dir)

    def read_parent_keys(table: Table) -> DataFrame:
        return (
            source.keys(table)
            if table.landed
            else source.requested_keys(table, "INSERT")
        )

    def find_orphans(table: Table) -> DataFrame:
        df = source.delivered(table) if table.landed else read_staff(source, table)
        parent_keys = {
            fk.column: read_parent_keys(fk.parent) for fk in table.foreign_keys
        }
        return _with_table_name(
            table, constraints.check_foreign_keys(df, table.key, parent_keys)
        )

    return union_all(
        find_orphans(table) for table in ALL_TABLES if table.foreign_keys
    ).distinct()
