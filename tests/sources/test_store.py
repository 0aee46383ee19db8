"""Tests for writing, overwriting and locating tables."""

from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds

from mortise import Source, Store
from mortise.schemas.campus import TERMS
from mortise.sources.catalog import create_tables, publish_tables
from mortise.sources.scratch import (
    materialize,
    materialize_all,
    scratch_scope,
    shared_folder,
    staged,
)
from mortise.sources.source import open_folders
from tests.support.frames import collect_sorted_rows


def test_failed_write_leaves_table_unchanged(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            "numbers",
            spark.range(100).filter("assert_true(id < 99, 'stopped') IS NULL"),
        )
    assert store.read("numbers").count() == 3
    store.write("numbers", spark.range(5))
    assert store.read("numbers").count() == 5


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="nothing"):
        store.read("nothing")


def test_rejects_same_input_and_output_directory(spark, tmp_path):
    with pytest.raises(ValueError):
        open_folders(spark, f"{tmp_path}/", f"file:{tmp_path}")


@pytest.mark.usefixtures("many_tasks")
def test_clustered_files_have_disjoint_min_max_statistics(spark, store):
    df = spark.range(4000).select(timestamp_seconds(F.hash("id")).alias("time"))
    clustered_df = store.write_clustered("times", df, ["time"])
    footers = (
        pq.read_metadata(urlparse(uri).path) for uri in clustered_df.inputFiles()
    )
    statistics = (footer.row_group(0).column(0).statistics for footer in footers)
    bounds = [
        bound
        for pair in sorted((stats.min, stats.max) for stats in statistics)
        for bound in pair
    ]
    assert len(bounds) == 8 and bounds == sorted(bounds)
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) is None


def test_rows_stay_sorted_within_each_partition(spark, store):
    df = spark.range(2000).selectExpr("string(id % 3) AS kind", "hash(id) AS price")
    for uri in store.write_clustered(
        "prices", df, ["price"], folders=["kind"]
    ).inputFiles():
        prices = pq.ParquetFile(urlparse(uri).path).read()["price"].to_pylist()
        assert "/kind=" in uri and prices == sorted(prices)


def test_json_round_trip_preserves_values(spark, store):
    timestamp = datetime(2025, 3, 9, 6, 0, 0, 123456, tzinfo=timezone.utc)
    df = spark.createDataFrame(
        [
            (1, 'a "line"\r\nbreak  🏡 \\', 0.1 + 0.2, [None, ""], (None,), timestamp),
            (2, "", float("inf"), [], None, None),
            (3, None, 5e-324, None, ("",), timestamp.replace(year=1500)),
        ],
        "id int, text string, price double, tags array<string>, "
        "address struct<city:string>, at timestamp",
    )
    assert collect_sorted_rows(store.write_json("export", df)) == collect_sorted_rows(
        df
    )


def test_catalog_tables_start_empty_and_creation_is_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path / "it's a folder"))
    database = create_tables(store, "campus", {TERMS.name: TERMS.ddl})
    assert spark.table(f"{database}.terms").isEmpty()

    store.write(TERMS.name, spark.createDataFrame([(1, "T", None, None)], TERMS.ddl))
    publish_tables(store, database, [TERMS.name])
    assert create_tables(store, "campus", {TERMS.name: TERMS.ddl}) == database
    assert collect_sorted_rows(spark.table(f"{database}.terms")) == [
        (1, "T", None, None)
    ]
    assert collect_sorted_rows(Source(spark, store.root).keys(TERMS)) == [(1,)]


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = urlparse(shared_folder(spark)).path
    assert all(shared_dir in uri for uri in materialize(spark.range(3)).inputFiles())
    with staged(spark.range(3), spark) as staged_df:
        part_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert part_file.exists()
    assert not part_file.parent.exists() and Path(shared_dir).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    existing_df = materialize(spark.range(1))
    with scratch_scope(spark) as outer_context:
        scoped_dfs = materialize_all(spark.range(1), spark.range(2))
        retained_df = outer_context.run(materialize, scoped_dfs[1])
        part_files = [
            Path(urlparse(uri).path) for df in scoped_dfs for uri in df.inputFiles()
        ]
    assert part_files and not any(path.exists() for path in part_files)
    assert (existing_df.count(), retained_df.count()) == (1, 2)
