"""Track row validity intervals across a request log.

Request ids serve as logical timestamps. A *history* holds a table's stored and inserted rows with
three extra columns: the ``request_id`` of the insert (null for a stored row), the insertion time
``born`` and the deletion time ``died``. A row exists in the open interval between the two.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    least,
    lit,
)

from mortise.operators.admission import ACCEPTED, MISSING, UniqueKeys, unique_key_tokens
from mortise.operators.first_come import losing_claimants
from mortise.operators.joins import lookup, union_all
from mortise.operators.ordering import running_max, running_min
from mortise.sources.scratch import keeping_only_its_result, materialize

MIN_TIME = -(2**63) + 1
MAX_TIME = 2**63 - 1

# Filter predicates for the two kinds of row in a history.
STORED = "request_id IS NULL"
INSERTED = "request_id IS NOT NULL"


def build_history(stored: DataFrame, inserted: DataFrame | None = None) -> DataFrame:
    """Combine stored rows with ``inserted`` ones, which also have ``request_id`` and ``at``."""
    df = stored.selectExpr(
        "*", "CAST(NULL AS bigint) AS request_id", f"{MIN_TIME}L AS born"
    )
    if inserted is not None:
        df = df.unionByName(
            inserted.selectExpr(*stored.columns, "request_id", "at AS born")
        )
    return df.withColumn("died", lit(MAX_TIME))


def filter_live_rows(history: DataFrame) -> DataFrame:
    """Keep the rows that exist at the end of the log."""
    return history.filter(f"died = {MAX_TIME}L")


def expire_rows(history: DataFrame, column: str, delete_times: DataFrame) -> DataFrame:
    """Cap ``died`` using the ``(key, time)`` pairs in ``delete_times``, joined on ``column``."""
    joined = lookup(history, delete_times.toDF(column, "_end"), column, "left")
    return joined.withColumn("died", least("died", "_end")).select(*history.columns)


def reject_outside_lifetime(
    requests: DataFrame, history: DataFrame, key: str = "id"
) -> DataFrame:
    """Set ``outcome`` to missing for accepted requests whose row did not exist at request time."""
    joined = lookup(requests, history.select(key, "born", "died"), key, "left")
    row_exists = "coalesce(born < request_id AND request_id < died, false)"
    outcome = expr(
        f"IF(outcome = '{ACCEPTED}' AND NOT {row_exists}, '{MISSING}', outcome)"
    )
    return joined.withColumn("outcome", outcome).select(*requests.columns)


def find_first_deletes(deletes: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``(id, request_id)`` for the earliest delete within each row's lifetime."""
    matched = lookup(
        deletes.select("id", "request_id"), history.select("id", "born", "died"), "id"
    )
    matched = matched.filter("born < request_id AND request_id < died")
    return materialize(
        matched.groupBy("id").agg(F.min("request_id").alias("request_id"))
    )


def find_probes_with_held_tokens(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the ``request_id`` of each ``(request_id, token, at)`` probe whose token is held.

    ``intervals`` has ``(token, born, died)``. A single pass in time order with a running maximum of
    the end time avoids comparing every probe with every interval of its token.
    """
    starts = intervals.groupBy("token", col("born").alias("at")).agg(
        F.max("died").alias("died")
    )
    timeline = running_max(
        union_all([probes, starts]),
        "held_until",
        col("died"),
        ["token"],
        ["at", asc_nulls_last("request_id")],
    )
    return timeline.filter("request_id IS NOT NULL AND held_until > at").select(
        "request_id"
    )


def with_min_live_id(
    probes: DataFrame, history: DataFrame, column: str, name: str
) -> DataFrame:
    """Add ``name``: the lowest id of the rows that match a probe on ``column`` at its time ``at``.

    Ids must increase with insertion time, as generated ids do.
    """
    holders = history.selectExpr(column, "died AS at", "struct(id, born) AS holder")
    timeline = running_min(
        union_all([probes, holders.dropna(subset=column)]),
        "holder",
        col("holder"),
        [column],
        [desc("at"), "request_id", "holder"],
    )
    return timeline.filter("request_id IS NOT NULL").selectExpr(
        *probes.columns, f"IF(holder.born < at, holder.id, NULL) AS {name}"
    )


@keeping_only_its_result
def clashing_inserts(history: DataFrame, keys: UniqueKeys) -> DataFrame:
    """Return the ``request_id`` of each insert that violates one of the unique ``keys``.

    Deleting an inserted row releases its keys, which count as new tokens from then on. A release
    only happens if the insert succeeded, so conflicts and releases are computed alternately until
    they converge. The initial estimate is that all deletes succeed, so one iteration is enough for
    a key that is acquired and released any number of times.
    """
    token = explode(unique_key_tokens(keys)).alias("token")
    claims = history.select("request_id", "born", "died", token).filter(
        "token IS NOT NULL"
    )
    stored = claims.filter(STORED).groupBy("token").agg(F.max("died").alias("freed"))
    claims = claims.filter(INSERTED)
    stored_conflicts = (
        lookup(claims, stored, "token").filter("born < freed").select("request_id")
    )
    stored_conflicts = materialize(stored_conflicts.distinct())
    claims = materialize(claims.join(stored_conflicts, "request_id", "left_anti"))

    expiring_claims = claims.filter(f"died < {MAX_TIME}L")
    releases = expiring_claims.select("token", "died")
    while True:
        timeline = union_all(
            [claims, releases.selectExpr("token", "died AS born", "died AS since")]
        )
        versioned_claims = (
            running_max(timeline, "since", col("since"), ["token"], ["born"])
            .filter(INSERTED)
            .select("request_id", concat_ws(" since ", "token", "since"))
        )
        rejected = losing_claimants(versioned_claims.toDF("claimant", "token")).toDF(
            "request_id"
        )
        deleted = expiring_claims.join(rejected, "request_id", "left_anti")
        assumed = releases
        releases = materialize(deleted.select("token", "died"))
        if same_rows(assumed, releases, releases.columns):
            return rejected.union(stored_conflicts)


def same_rows(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether two DataFrames are equal on ``columns``. Neither may contain duplicates."""
    combined = left.select(*columns).union(right.select(*columns))
    return combined.groupBy(*columns).count().filter("count = 1").isEmpty()
