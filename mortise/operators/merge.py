"""Join-based updates and upserts for tables backed by immutable files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from mortise.operators.joins import union_all


def get_latest_values(
    edits: DataFrame,
    key: str,
    columns: Sequence[str],
    order_by: Sequence[str] = ("sent_at", "request_id"),
) -> DataFrame:
    """Reduce a batch or stream of partial edits to the latest value per key and column.

    ``edits`` has the key, ``sent_at``, ``order_by``, the columns and a struct ``sent`` that flags
    which columns each edit sets. In the result each column is a struct of the latest edit's
    ``order_by`` and ``value``, or null if no edit set it; ``edited_at`` is the latest ``sent_at``
    and ``n_edits`` the number of edits. Aggregating with ``max`` makes the values independent of
    arrival order and duplicates, and lets hot keys be partially aggregated before the shuffle.
    """
    order_sql = ", ".join(order_by)
    latest_exprs = (
        f"max(IF(sent.`{name}`, struct({order_sql}, `{name}` AS value), NULL)) AS `{name}`"
        for name in columns
    )
    agg_exprs = (*latest_exprs, "max(sent_at) AS edited_at", "count(*) AS n_edits")
    return edits.groupBy(key).agg(*map(expr, agg_exprs))


def update_by_key(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Overwrite ``columns`` where ``updates``, from :func:`get_latest_values`, has a value.

    Updates for unknown keys are ignored. The other columns of ``updates`` are added, and are null
    for rows without an update; ``how="inner"`` drops those rows.
    """
    renamed = {name: f"_new_{name}" for name in columns}
    merged = {
        name: expr(f"IF(`{new_name}` IS NULL, `{name}`, `{new_name}`.value)")
        for name, new_name in renamed.items()
    }
    joined = target.join(updates.withColumnsRenamed(renamed), key, how)
    return joined.withColumns(merged).drop(*renamed.values())


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace matching ``target`` rows with ``source`` rows and insert the rest (null-safe key)."""
    # Wrap the key in a struct to make the join null-safe.
    source_keys = source.select(struct(*key).alias("_key"))
    unchanged = target.join(source_keys, struct(*key) == col("_key"), "left_anti")
    return union_all([unchanged, source])
