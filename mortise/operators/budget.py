"""Greedy per-group budget admission, equivalent to processing rows sequentially.

A row is admitted if its amount fits the group's remaining budget and no earlier row of the same
kind was admitted. A rejected row consumes no budget, so a later, smaller one may still fit.

If the first rows of each kind fit the budget together, one aggregation resolves the group.
Otherwise, each iteration admits small rows (at most half the remaining budget) up to the first
*event*: a small row that does not fit, or a large one that does. Either leaves less than half the
budget, so the iteration count is bounded by the budget's bit length, regardless of group size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mortise.operators.joins import lookup, union_all
from mortise.operators.ordering import top_k_per_group, running_sum
from mortise.sources.scratch import (
    keeping_only_its_result,
    materialize,
    materialize_all,
)

_COLUMNS = ("id", "owner", "kind", "turn", "amount", "room")
_GROUP_KEY = ["owner", "kind"]


def _admit_groups_within_budget(rows: DataFrame) -> list[DataFrame]:
    """Return the admitted ids of groups within budget, and all rows of groups over budget."""
    first_per_kind = materialize(top_k_per_group(rows, 1, _GROUP_KEY, ["turn"]))
    totals = first_per_kind.groupBy("owner").agg(
        expr("sum(amount) > max(room) AS tight")
    )
    over_budget = totals.filter("tight").select("owner")
    return materialize_all(
        lookup(first_per_kind, over_budget, "owner", "left_anti").select("id"),
        lookup(rows, over_budget, "owner", "left_semi"),
    )


def _admit_until_event(rows: DataFrame) -> list[DataFrame]:
    """Return the ids admitted up to each group's first event, and the remaining candidate rows."""
    small = (
        rows.filter("2 * amount <= room")
        .groupBy(*_GROUP_KEY)
        .agg(F.min("turn").alias("first"))
    )
    flagged = lookup(rows, small, _GROUP_KEY, "left").withColumn(
        "counts", expr("turn <=> first")
    )
    totals = running_sum(
        flagged, "used", expr("IF(counts, amount, 0)"), ["owner"], ["turn"]
    )
    large_fits = (
        "2 * amount > room AND used + amount <= room AND coalesce(turn < first, true)"
    )
    fits_budget = expr(f"IF(counts, used <= room, {large_fits})")
    totals = materialize(totals.withColumn("fits", fits_budget))
    events = (
        totals.filter("counts <> fits")
        .groupBy("owner")
        .agg(F.min("turn").alias("event"))
    )
    with_events = lookup(totals, events, "owner", "left")
    admitted = materialize(with_events.filter("fits AND coalesce(turn <= event, true)"))

    spent = admitted.groupBy("owner").agg(F.sum("amount").alias("spent"))
    remaining = lookup(
        with_events.filter("turn > event"), admitted, _GROUP_KEY, "left_anti"
    )
    remaining = lookup(remaining, spent, "owner").withColumn(
        "room", expr("room - spent")
    )
    return [admitted.select("id"), remaining.select(*_COLUMNS)]


@keeping_only_its_result
def admit_within_budget(rows: DataFrame) -> DataFrame:
    """Return the ``id`` of each admitted row, given ``(id, owner, kind, turn, amount, room)``.

    ``room`` is the budget of the row's ``owner``, and ``turn`` is a sort key that is unique per
    owner. All columns must be non-null, and amounts must be non-negative.
    """
    admitted_dfs, rows = [], rows.select(*_COLUMNS)
    while True:
        admitted_ids, rows = _admit_groups_within_budget(
            materialize(rows.filter("amount <= room"))
        )
        admitted_dfs.append(admitted_ids)
        if rows.isEmpty():
            return union_all(admitted_dfs)
        admitted_ids, rows = _admit_until_event(rows)
        admitted_dfs.append(admitted_ids)
