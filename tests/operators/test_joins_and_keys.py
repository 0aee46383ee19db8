"""Tests for skew joins, key filtering and ID generation."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mortise.operators import joins
from mortise.operators.keys import assign_ids, assign_object_ids, get_max_id
from tests.support.frames import get_physical_plan, collect_sorted_rows, with_settings

SMALL_PARTITIONS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.usefixtures("many_tasks")
def test_lookup_splits_skewed_partition_between_aggregations_on_join_key(spark):
    df = spark.range(0, 20000, 1, 8).withColumn("key", expr("IF(id % 20 = 0, id, 1)"))
    counts_df = df.groupBy("key").count()
    with with_settings(spark, SMALL_PARTITIONS):
        result_df = (
            joins.lookup(df, counts_df, "key")
            .groupBy("key")
            .agg(F.max("count"), F.sum("id"))
        )
        assert len(result_df.collect()) == 1001
        assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize("limit", [2, 1000])
def test_filter_by_keys_pushes_down_only_small_key_sets(
    spark, store, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", limit)
    table = store.write_clustered("numbers", spark.range(100), ["id"])
    result_df = joins.filter_by_keys(table, "id", spark.range(98, 101))
    assert collect_sorted_rows(result_df) == [(98,), (99,)]
    assert ("PushedFilters: [In(id" in get_physical_plan(result_df)) == (limit == 1000)
    assert joins.filter_by_keys(table, "id", spark.range(0)).isEmpty()


@pytest.mark.usefixtures("many_tasks")
def test_ids_are_consecutive_and_ordered_across_partitions(spark):
    df = spark.range(500).selectExpr("id * id AS serial").repartition(7)
    numbered_df = assign_ids(df, 2**40, ["serial"])
    assert collect_sorted_rows(numbered_df) == [
        (n * n, 2**40 + n + 1) for n in range(500)
    ]


def test_id_generation_handles_empty_table(spark):
    assert get_max_id(spark.range(0)) == 0
    assert assign_ids(spark.range(0).toDF("serial"), 0, ["serial"]).isEmpty()


def test_generated_object_ids_do_not_collide_with_existing_ids(spark):
    def get_assigned_ids(supplied_ids: dict, stored_df=None) -> dict:
        df = spark.createDataFrame(
            list(supplied_ids.items()), "serial bigint, _id string"
        )
        return dict(collect_sorted_rows(assign_object_ids(df, "serial", stored_df)))

    baseline = get_assigned_ids({1: None, -1: None})
    second = get_assigned_ids({1: None, -1: None, 2: baseline[1]})
    third = get_assigned_ids(
        {1: None, 2: baseline[1]}, spark.createDataFrame([(second[1],)], "_id string")
    )
    assert second[-1] == baseline[-1] and second[2] == baseline[1]
    ids = {baseline[-1], baseline[1], second[1], third[1]}
    assert len(ids) == 4 and all(
        f"{int(object_id, 16):024x}" == object_id for object_id in ids
    )
