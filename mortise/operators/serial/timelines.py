"""Derive the state each step sees from estimated outcomes, using skew-resistant prefix scans.

The estimate (``guess``) records whether each step is ``applied``, to which ``row``, and with which
``parents``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, isnotnull

from mortise.operators.joins import lookup, union_all
from mortise.operators.ordering import running_max, running_sum
from mortise.operators.serial import cells
from mortise.schemas.tables import OnDelete


def compute_row_lifetimes(initial_rows: DataFrame, guess: DataFrame) -> DataFrame:
    """Union the initial rows with all inserts, and compute when each row is deleted.

    ``died`` is the time of the earliest delete, direct or cascading, and ``expires`` is that of the
    earliest cascading delete. A rejected insert has ``n_rows = 0``, but still gets the lifetime it
    would have had.
    """
    inserted = guess.filter("op = 'INSERT'").select(
        "row",
        "slot",
        "tokens",
        col("at").alias("born"),
        col("applied").cast("bigint").alias("n_rows"),
        cells.ties(col("parents"), col("refs")).alias("ties"),
    )
    rows = initial_rows.unionByName(inserted)
    delete_times = (
        guess.filter("applied AND op = 'DELETE'").groupBy("row").agg(F.min("at"))
    )
    cascade_parents = (
        f"filter(ties, tie -> tie.action = '{OnDelete.CASCADE.value}').parent"
    )
    delete_causes = rows.selectExpr(
        "row", "born", f"explode(array_append({cascade_parents}, row)) AS cause"
    )
    end_times = (
        lookup(delete_causes, delete_times.toDF("cause", "at"), "cause")
        .filter("at > born")
        .groupBy("row")
        .agg(
            expr("min(at) AS died"),
            expr("min(at) FILTER (WHERE cause <> row) AS expires"),
        )
    )
    return rows.join(end_times, "row", "left")


def holders_seen(rows: DataFrame, guess: DataFrame) -> DataFrame:
    """Return ``(at, seen)``: the latest prior write ``(cell, since, row)`` to each cell a step reads.

    ``row`` is null if the cell was released. Cells that were never held are omitted.
    """
    existing_rows = rows.filter("n_rows > 0")
    applied_steps = guess.filter("applied")
    # A row subject to cascading deletes is never a parent, so it still has its original slot.
    released_cells = "array_append(tokens, IF(died = expires, slot, NULL))"
    writes = union_all(
        [
            existing_rows.selectExpr(
                "explode(array_append(tokens, slot)) AS cell", "born AS at", "row"
            ),
            existing_rows.selectExpr(
                f"explode({released_cells}) AS cell", "died AS at"
            ),
            applied_steps.filter("op IN ('DELETE', 'REKEY')").selectExpr(
                "slot AS cell", "at"
            ),
            applied_steps.selectExpr("new_slot AS cell", "at", "row"),
        ]
    )
    read_set = "array_union(concat(array(slot, new_slot), tokens), coalesce(refs.cell, array()))"
    timeline = union_all(
        [
            guess.selectExpr(f"explode({read_set}) AS cell", "at"),
            writes.selectExpr("cell", "at", "struct(cell, at AS since, row) AS holder"),
        ]
    )
    timeline = timeline.dropna(subset=["cell", "at"]).withColumn(
        "writes", isnotnull("holder")
    )
    forward_filled = running_max(
        timeline, "holder", col("holder"), ["cell"], ["at", "writes"]
    )
    return (
        forward_filled.filter("NOT writes")
        .groupBy("at")
        .agg(collect_list("holder").alias("seen"))
    )


def children_met(rows: DataFrame, guess: DataFrame) -> DataFrame:
    """Return ``(at, n_children, restricted)`` for the target row of each delete and key change."""
    deltas = (
        rows.selectExpr("inline(ties)", "born", "died", "n_rows")
        .selectExpr("*", "stack(2, born, n_rows, died, -n_rows) AS (at, change)")
        .filter("at IS NOT NULL")
        .groupBy(
            "parent", expr(f"action = '{OnDelete.RESTRICT.value}' AS restricts"), "at"
        )
        .agg(F.sum("change").alias("change"))
    )
    probes = guess.filter("op IN ('DELETE', 'REKEY') AND row IS NOT NULL").selectExpr(
        "row AS parent", "explode(array(false, true)) AS restricts", "at"
    )
    timeline = union_all([probes, deltas])
    partition_cols = ["parent", "restricts"]
    running_counts = running_sum(
        timeline, "n", col("change"), partition_cols, ["at", "change"]
    )
    return (
        running_counts.filter("change IS NULL")
        .groupBy("at")
        .agg(
            expr("sum(n) AS n_children"),
            expr("bool_or(restricts AND n > 0) AS restricted"),
        )
    )
