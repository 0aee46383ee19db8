"""Count the members that share groups with each member, without a self-join of large groups.

Each member's groups are sorted by descending size. Two members first co-occur in the group where
they share no larger group, and co-occur a second time where they share exactly one. Within a group,
only a member's *larger* groups matter, so members with the same larger groups form an equivalence
class. The largest group has one class, the next has at most two, and only classes are paired.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from mortise.operators.joins import flag_matches, lookup
from mortise.sources.scratch import keeping_only_its_result, materialize

MAX_LISTED_GROUPS = 64

_MEMBER_COLUMNS = ["member", "scope", "n_groups"]
_CLASS_KEY = ["group_id", "larger"]


def _cooccurrences_by_class(seats: DataFrame) -> DataFrame:
    sorted_groups = sort_array(collect_list(struct("size", "group_id")), asc=False)
    memberships = materialize(
        seats.groupBy(*_MEMBER_COLUMNS, "asked")
        .agg(sorted_groups["group_id"].alias("groups"))
        .selectExpr("*", "posexplode(groups) AS (rank, group_id)")
        .selectExpr(
            *_MEMBER_COLUMNS, "asked", "group_id", "slice(groups, 1, rank) AS larger"
        )
    )
    class_sizes = (
        memberships.groupBy(*_CLASS_KEY).count().toDF("group_id", "theirs", "n")
    )
    overlap_sql = "size(array_intersect(larger, theirs))"
    cooccurrences = (
        lookup(
            class_sizes,
            memberships.filter("asked").select(*_CLASS_KEY).distinct(),
            "group_id",
        )
        .groupBy(*_CLASS_KEY)
        .agg(*(expr(f"sum(IF({overlap_sql} = {count}, n, 0))") for count in (0, 1)))
        .toDF(*_CLASS_KEY, "first", "second")
    )
    return lookup(memberships.filter("asked"), cooccurrences, _CLASS_KEY).select(
        *_MEMBER_COLUMNS, "first", "second"
    )


def _cooccurrences_by_pair(requested: DataFrame, candidates: DataFrame) -> DataFrame:
    pairs = lookup(
        requested, candidates.selectExpr("group_id", "member AS other"), "group_id"
    )
    pair_counts = pairs.groupBy(*_MEMBER_COLUMNS, "other").count()
    return pair_counts.selectExpr(
        *_MEMBER_COLUMNS, "1 AS first", "int(count > 1) AS second"
    )


@keeping_only_its_result
def count_peers(
    seats: DataFrame, asked: DataFrame, max_listed: int = MAX_LISTED_GROUPS
) -> DataFrame:
    """Return ``(member, scope, n_groups, n_peers, n_frequent)`` for the members in ``asked``.

    ``seats`` holds distinct, non-null ``(member, scope, group)`` memberships, and each group belongs
    to one scope. A member's peers are the other members of its groups in that scope; frequent peers
    share two or more of those groups. Both counts are exact. The rare members of more than
    ``max_listed`` groups get no equivalence class and are joined pairwise instead.
    """
    seats = seats.toDF("member", "scope", "group_id")
    group_sizes = seats.groupBy("group_id").agg(F.count("*").alias("size"))
    groups_per_member = seats.groupBy("member", "scope").agg(
        F.count("*").alias("n_groups")
    )
    seats = lookup(
        lookup(seats, group_sizes, "group_id"), groups_per_member, ["member", "scope"]
    )
    seats = materialize(flag_matches(seats, "member", asked, "asked"))

    over_limit = col("n_groups") > max_listed
    requested = seats.filter("asked")
    counts = _cooccurrences_by_class(seats.filter(~over_limit))
    if not seats.filter(over_limit).isEmpty():
        counts = counts.union(
            _cooccurrences_by_pair(requested.filter(over_limit), seats)
        )
        counts = counts.union(
            _cooccurrences_by_pair(
                requested.filter(~over_limit), seats.filter(over_limit)
            )
        )
    # Subtract each member's co-occurrences with itself.
    return counts.groupBy(*_MEMBER_COLUMNS).agg(
        expr("sum(first) - 1 AS n_peers"),
        expr("sum(second) - int(n_groups > 1) AS n_frequent"),
    )
