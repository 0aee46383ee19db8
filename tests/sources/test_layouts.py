"""Tests for data layouts that enable file skipping, partial rewrites and shuffle-free joins."""

from itertools import pairwise
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mortise import Source, Store
from mortise.operators.curves import clustered_on_curve, with_hilbert_index
from mortise.plans.estate.indexes import location_index
from mortise.plans.layouts import lookup_in_sorted_copy
from mortise.plans.restaurant.order_audit import audit_bucketed_orders
from mortise.schemas.campus import ENROLLMENTS
from mortise.schemas.estate import LISTINGS
from mortise.sources.ranges import FILE_COLUMN, RangedTable
from mortise.sql_text import load_sql
from tests.support.documents import point, stored_listing
from tests.support.frames import (
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    with_settings,
)
from tests.support.inputs import make_input


def get_scanned_bytes(df: DataFrame, table: str) -> int:
    """Return the total size in bytes of the files of ``table`` that ``df`` would scan."""
    paths = (Path(unquote(urlparse(path).path)) for path in df.inputFiles())
    return sum(path.stat().st_size for path in paths if table in path.parts)


def keys(spark, *values: int | None) -> DataFrame:
    return spark.createDataFrame(zip(values), "key bigint")


@pytest.mark.usefixtures("many_tasks")
def test_bulk_key_lookup_scans_only_matching_files(spark, store, tmp_path):
    rows = [(n, n * 7 % 20_000, 1) for n in range(40_000)] + [(-1, None, 1)]
    source = Source(spark, make_input(tmp_path, enrollments=rows))
    keys_df = spark.range(100, 900).union(spark.range(19_000, 21_000))
    with with_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        matched_df = lookup_in_sorted_copy(
            source, store, ENROLLMENTS, ["student_id", "id"], keys_df
        )
    expected = [row for row in rows[:-1] if 100 <= row[1] < 900 or row[1] >= 19_000]
    assert collect_sorted_rows(matched_df, "id", "student_id", "section_id") == expected
    full_scan_bytes = get_scanned_bytes(store.read("enrollments"), "enrollments")
    assert 0 < get_scanned_bytes(matched_df, "enrollments") < full_scan_bytes / 4


@pytest.mark.usefixtures("many_tasks")
def test_file_skipping_handles_overlapping_ranges_and_nulls(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a name with spaces"))
    key_ranges = [
        (0, 90),
        (10, 20),
        (20, 20),
        (21, 29),
        (30, 40),
        (None, 5),
        (None, None),
    ]
    rows = [
        (part, part, value)
        for part, bounds in enumerate(key_ranges)
        for value in bounds
    ]
    store.write(
        "spans",
        spark.createDataFrame(rows, "n int, part int, x bigint").coalesce(1),
        ["n"],
    )
    table = RangedTable.of(store, "spans", ["x"])

    def get_scanned_partitions(*values: int | None) -> set[int]:
        return {
            row.part
            for row in table.read(table.files_for("x", keys(spark, *values))).collect()
        }

    assert get_scanned_partitions(20, 30, 30) == {0, 1, 2, 4}
    assert get_scanned_partitions(None, 91) == {5, 6}
    assert get_scanned_partitions() == set()


def test_hilbert_curve_visits_every_cell_in_unit_steps(spark):
    grid_df = spark.range(256).selectExpr("int(id div 16) AS a", "int(id % 16) AS b")
    indexed_df = with_hilbert_index(
        grid_df.selectExpr("*", "a AS x", "b AS y"), "n", "x", "y", 4
    )
    path = collect_sorted_rows(indexed_df, "n", "a", "b")
    assert [n for n, _, _ in path] == list(range(256))
    assert all(
        abs(x1 - x2) + abs(y1 - y2) == 1 for (_, x1, y1), (_, x2, y2) in pairwise(path)
    )


def test_hilbert_clustering_skips_files_on_both_keys_despite_skew(spark, store):
    df = spark.range(60_000).selectExpr(
        "id",
        "IF(id % 500 = 0, NULL, bigint(pow(pmod(hash(id), 2000), 3))) AS x",
        "IF(id % 3 = 0, 1, pmod(xxhash64(id), 900)) AS y",
    )
    clustered_df = store.write("both", clustered_on_curve(df, "x", "y", "id", 64))
    table = RangedTable.of(store, "both", ["x", "y"])
    for column, value in [("x", 700**3), ("y", 555)]:
        matched_df = table.rows_for(column, keys(spark, value))
        assert (
            collect_sorted_rows(matched_df.drop(FILE_COLUMN))
            == collect_sorted_rows(df.filter(col(column) == value))
            != []
        )
        assert (
            get_scanned_bytes(matched_df, "both")
            < get_scanned_bytes(clustered_df, "both") / 4
        )


@pytest.mark.usefixtures("many_tasks")
def test_location_index_skips_files_on_both_axes(spark, store, tmp_path):
    listings = [
        stored_listing(n, location=point(n % 40 * 1.0, n // 40 * 1.0))
        for n in range(1600)
    ]
    source = Source(spark, make_input(tmp_path, listings=listings))
    with with_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        location_index(store, 1.0).build(source.rows(LISTINGS), "origin")
    table = RangedTable.of(store, "indexes/location", ["cell_x", "cell_y"])
    for axis in ("cell_x", "cell_y"):
        assert (
            0
            < table.files_for(axis, keys(spark, 13).selectExpr("int(key)")).count()
            <= 10
        )


def test_bucketed_order_audit_avoids_shuffle(spark, store, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    expected = collect_sorted_rows(
        run_sql(sample_dir, load_sql("audit_bucketed_orders"))
    )
    assert (
        collect_sorted_rows(
            audit_bucketed_orders(spark, sample_dir, store.root, max_lines=6)
        )
        == expected
    )

    audit_bucketed_orders(spark, sample_dir, store.root)
    original_locations = store.locations("orders_with_lines/*")
    # Simulate a new application's empty catalog. Dropping external tables keeps their files.
    for database in spark.catalog.listDatabases("buckets_*"):
        for table in spark.catalog.listTables(database.name):
            spark.sql(f"DROP TABLE {database.name}.{table.name}")
    findings_df = audit_bucketed_orders(spark, sample_dir, store.root)
    assert collect_sorted_rows(findings_df) == expected
    assert "Exchange" not in get_physical_plan(findings_df)
    assert store.locations("orders_with_lines/*") == original_locations
