"""Enforce a limit on account totals as items are added, updated and removed.

An *entry* ``(account, at, item, amount, adds, booked)`` either ``adds`` an item or updates its
amount; a removal sets the amount to 0. Only ``booked`` entries count toward the total. An addition
is within the limit if, after it, the account has no negative amount and its total does not exceed
the limit. Only additions are validated, so an update can take an account over its limit, and a
later one can bring it back under.

Without updates, use :mod:`mortise.operators.budget`, which needs no initial estimate.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from mortise.operators.joins import lookup
from mortise.operators.ordering import running_max, running_sum
from mortise.sources.scratch import materialize

_SCAN_COLUMNS = (
    "account",
    "item",
    "adds",
    "booked",
    "eligible",
    "weight",
    "change",
    "total",
)


def _with_weights(entries: DataFrame, limit: int) -> DataFrame:
    """Add ``weight``: the amount, or ``limit + 1`` to block additions if negative or over limit."""
    weight = when(col("amount").between(0, limit), col("amount")).otherwise(limit + 1)
    return entries.withColumn("weight", weight.cast("bigint"))


def with_running_totals(entries: DataFrame, limit: int) -> DataFrame:
    """Add each entry's ``change`` and the running ``total``, which is exact within the limit."""
    weighted = _with_weights(entries, limit)
    # Split each entry into a read of the item's previous weight, then a write of its new weight.
    timeline = weighted.withColumn("marks", explode(lit([False, True])))
    write = when(col("marks") & col("booked"), struct("at", "weight"))
    with_previous = running_max(
        timeline, "before", write, ["account", "item"], ["at", "marks"]
    )
    change_sql = "IF(booked, weight - coalesce(before.weight, 0), 0) AS change"
    changes = with_previous.filter("NOT marks").selectExpr(
        *weighted.columns, change_sql
    )
    return running_sum(changes, "total", col("change"), ["account"], ["at", "item"])


def find_over_limit_additions(entries: DataFrame, limit: int) -> DataFrame:
    """Return ``at`` for over-limit additions, using ``booked`` as an estimate for other entries.

    An addition is booked if it is within the limit and ``eligible``. Accounts whose weights sum to
    at most the limit are skipped, and the rest are range-partitioned. Each partition is scanned
    from the total implied by the estimate, correcting the estimate along the way. The result is
    therefore correct at least up to the estimate's first error, and an estimate that matches the
    result is correct.
    """
    totals = (
        _with_weights(entries, limit)
        .groupBy("account")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = materialize(
        lookup(entries, totals.filter(col("weight") > limit), "account", "left_semi")
    )
    if candidates.isEmpty():
        return candidates.select("at")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_account, offset = None, 0
        for batch in batches:
            # Corrections map each misestimated item to its weight, or None if it does not count.
            over_limit, corrections = [], {}
            rows = zip(*(batch[name].to_pylist() for name in _SCAN_COLUMNS))
            for account, item, adds, booked, eligible, weight, change, total in rows:
                if account != current_account:
                    current_account = account
                    offset = 0
                    corrections = {}
                over_limit.append(adds and total + offset - change + weight > limit)
                if adds and booked != (eligible and not over_limit[-1]):
                    corrections[item] = None if booked else 0
                if item in corrections:
                    offset -= change
                    if corrections[item] is not None:
                        offset, corrections[item] = (
                            offset + weight - corrections[item],
                            weight,
                        )
            yield batch.select(["at"]).filter(pa.array(over_limit, pa.bool_()))

    order_by = ["account", "at", "item"]
    sorted_df = (
        with_running_totals(candidates, limit)
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
    )
    return sorted_df.select("at", *_SCAN_COLUMNS).mapInArrow(
        scan_partition, candidates.select("at").schema
    )
