"""Compute and apply the net row changes between two snapshots of a table."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, struct, when

INSERTED = "inserted"
DELETED = "deleted"
UPDATED = "updated"


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return ``(key, change, changed_columns, before, after)`` for each key whose row differs.

    ``key`` must be unique in both snapshots. Only ``compare_cols`` are compared, using null-safe
    equality. For updated rows, ``changed_columns`` lists the differing columns alphabetically.
    """
    # Most rows are unchanged, so join and compare flat columns without duplicating the key.
    # Build the structs and change metadata only for rows that differ.
    value_cols = [name for name in old_df.columns if name != key]

    def tag_version(df: DataFrame, version: str) -> DataFrame:
        return df.select(key, *value_cols, lit(True).alias(f"_in{version}")).alias(
            version
        )

    def get_col(version: str, name: str) -> Column:
        return col(key) if name == key else col(f"{version}.`{name}`")

    def build_row_struct(version: str) -> Column:
        row = struct(*(get_col(version, name).alias(name) for name in old_df.columns))
        return when(col(f"_in{version}"), row)

    differs = {
        name: ~get_col("_old", name).eqNullSafe(get_col("_new", name))
        for name in compare_cols
    }
    is_insert = isnull("_in_old")
    is_delete = isnull("_in_new")
    changed_cols = concat_ws(
        ",", *(when(differs[name], name) for name in sorted(compare_cols))
    )
    return (
        tag_version(old_df, "_old")
        .join(tag_version(new_df, "_new"), key, "full")
        .filter(reduce(or_, differs.values(), is_insert | is_delete))
        .select(
            key,
            when(is_insert, INSERTED)
            .when(is_delete, DELETED)
            .otherwise(UPDATED)
            .alias("change"),
            when(~is_insert & ~is_delete, changed_cols).alias("changed_columns"),
            build_row_struct("_old").alias("before"),
            build_row_struct("_new").alias("after"),
        )
    )


def apply_diff(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the result of :func:`diff_rows` to the old snapshot. This operation is idempotent."""
    unchanged = df.join(changes, key, "left_anti")
    return unchanged.unionByName(changes.filter("after IS NOT NULL").select("after.*"))
