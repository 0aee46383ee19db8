"""Helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def with_costly_column(rows: DataFrame, name: str, value: Column | str) -> DataFrame:
    """Add a column from a Column or SQL expression, evaluating it exactly once per row.

    Catalyst inlines a column's expression into every filter that references it, which is very
    expensive for parsing and tokenising. It cannot push filters through a generator, so the value
    is wrapped in one as an optimisation barrier.
    """
    computed_df = rows.withColumn(
        name, expr(value) if isinstance(value, str) else value
    )
    return computed_df.withColumn(name, expr(f"explode(array(`{name}`))"))


def sql_string(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
