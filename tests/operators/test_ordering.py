"""Tests for row numbers, running aggregates and time joins when a group spans many partitions."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id

from mortise.operators.ordering import (
    top_k_per_group,
    with_row_number,
    running_max,
    running_sum,
)
from mortise.operators.timeline import count_overlaps, join_next_event
from tests.support.frames import get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "id bigint, owner string, time bigint"


def random_events(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    owners = ["hot"] * 6 + [None] * 4 + ["a", "b"]
    return [
        (n, rng.choice(owners), rng.choice([None, *range(-40, 40)]))
        for n in range(count)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    events = random_events(400, seed=1)
    counts, expected = Counter(), []
    for key, owner, _ in sorted(
        events, key=lambda row: (row[2] is None, row[2] or 0, row[0])
    ):
        counts[owner] += 1
        expected.append((key, counts[owner]))
    df = spark.createDataFrame(events, SCHEMA)
    numbered_df = with_row_number(df, ["owner"], [asc_nulls_last("time"), "id"])
    assert collect_sorted_rows(numbered_df, "id", "position") == sorted(expected)


@pytest.mark.parametrize(
    ("operator", "reduce"), [(running_sum, sum), (running_max, max)]
)
def test_running_aggregates_skip_nulls(spark, operator, reduce):
    events = random_events(200, seed=2)
    times_by_owner, expected = defaultdict(list), []
    for key, owner, time in events:
        times_by_owner[owner] += [] if time is None else [time]
        expected.append(
            (key, reduce(times_by_owner[owner]) if times_by_owner[owner] else None)
        )
    result_df = operator(
        spark.createDataFrame(events, SCHEMA), "so_far", col("time"), ["owner"], ["id"]
    )
    assert collect_sorted_rows(result_df, "id", "so_far") == expected


def test_single_group_is_numbered_by_multiple_tasks(spark):
    numbered_df = with_row_number(
        spark.range(4000).withColumn("owner", lit(1)), ["owner"], ["id"]
    )
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        F.count("position").alias("n")
    )
    assert max(row.n for row in partition_counts_df.collect()) < 4000


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(100).withColumn("odd", col("id") % 2), 2, ["odd"], ["id"]
    )
    assert collect_sorted_rows(top_k_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)


def test_join_next_event_matches_brute_force(spark):
    probes = random_events(200, seed=3)
    events = random_events(150, seed=4)
    expected = []
    for key, owner, time in probes:
        candidates = [
            (event_time - time, event_id)
            for event_id, event_owner, event_time in events
            if None not in (owner, time, event_time)
            and event_owner == owner
            and 0 <= event_time - time <= 2
        ]
        expected.append((key, *reversed(min(candidates, default=(None, None)))))
    dfs = (spark.createDataFrame(rows, SCHEMA) for rows in (probes, events))
    assert collect_sorted_rows(join_next_event(*dfs, on="owner", within=2)) == expected


def test_count_overlaps_matches_brute_force(spark):
    events = [row for row in random_events(300, seed=5) if None not in row]
    expected = [
        (
            key,
            sum(
                other_owner == owner and abs(other_time - time) < 3
                for _, other_owner, other_time in events
            )
            - 1,
        )
        for key, owner, time in events
    ]
    overlaps_df = count_overlaps(
        spark.createDataFrame(events, SCHEMA), "owner", length=3
    )
    assert collect_sorted_rows(overlaps_df, "id", "n_overlaps") == expected
