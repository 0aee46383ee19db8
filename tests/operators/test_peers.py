"""Tests for peer counts against brute-force pair enumeration."""

import random
from collections import Counter

import pytest

from mortise.operators.peers import count_peers
from tests.support.frames import collect_sorted_rows


@pytest.mark.usefixtures("many_tasks")
def test_count_peers_matches_brute_force(spark):
    rng = random.Random(1)
    groups = [*range(30), *[0, 1, 2, 4] * 10]
    memberships = {
        (rng.randrange(80), g % 2, g) for g in rng.choices(groups, k=500)
    } | {(90, 5, 77)}
    expected = []
    for member, scope in {row[:2] for row in memberships if row[0] % 3 == 0}:
        member_groups = {
            group
            for other, other_scope, group in memberships
            if (other, other_scope) == (member, scope)
        }
        shared_counts = Counter(
            other
            for other, _, group in memberships
            if group in member_groups and other != member
        )
        expected.append(
            (
                member,
                scope,
                len(member_groups),
                len(shared_counts),
                sum(n > 1 for n in shared_counts.values()),
            )
        )

    df = spark.createDataFrame(list(memberships), "member bigint, scope int, group int")
    assert collect_sorted_rows(
        count_peers(df, spark.range(0, 99, 3), max_listed=3)
    ) == sorted(expected)


def test_count_peers_handles_large_groups_without_enumerating_pairs(spark):
    members_df = spark.range(200_000)
    memberships_df = members_df.selectExpr(
        "id", "0", "explode(array(-1, IF(id % 2 = 0, -2, -3), id div 4))"
    )
    counts_df = (
        count_peers(memberships_df, members_df)
        .select("n_groups", "n_peers", "n_frequent")
        .distinct()
    )
    assert collect_sorted_rows(counts_df) == [(3, 199_999, 100_001)]
