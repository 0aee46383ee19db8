"""Changes rewrite only the affected files and produce the same tables as a full rewrite."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mortise import Source, Store
from mortise.jobs import get_all_jobs
from mortise.schemas.restaurant import FOOD_ORDERS, ORDER_ITEMS
from mortise.sources.rewrite import Rewrite
from tests.support.documents import make_listing, stored_listing
from tests.support.frames import get_physical_plan, collect_sorted_rows
from tests.support.inputs import (
    LANDED_TABLE_NAMES,
    NOON,
    add_file,
    make_input,
    oid,
    make_request,
)

JOBS = get_all_jobs()
CHANGED_TABLES = {
    "delete_orders_cascade": ["food_orders", "order_items"],
    "delete_students_sections_cascade": ["students", "sections", "enrollments"],
    "delete_instructors_set_null": ["instructors", "sections"],
    "delete_parents_restrict": ["diners", "menu_items", "courses", "terms"],
    "update_orders_by_key": ["food_orders"],
    "refresh_order_subtotals": ["food_orders"],
    "post_grades": ["enrollments"],
    "update_listings": ["listings"],
    "upsert_listings": ["listings"],
}


def list_shared_files(store: Store, table_name: str) -> list[str]:
    return [Path(path).stem for path in store.parts(table_name)[:-1]]


def read_written_keys(store: Store, table_name: str) -> list:
    return [
        row[0]
        for row in collect_sorted_rows(
            store.spark.read.parquet(store.location(table_name))
        )
    ]


@pytest.fixture(scope="module")
def divided_dir(data_dir, tmp_path_factory) -> Path:
    """Split each table of the smallest sample into files ranging from one row to most rows."""
    input_dir = tmp_path_factory.mktemp("divided")
    for name in LANDED_TABLE_NAMES:
        table = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        (input_dir / f"{name}.parquet").mkdir()
        offsets = [0, 1, 2, 3, 5, 8, 13, 40, len(table)]
        for start, end in zip(offsets, offsets[1:]):
            pq.write_table(
                table[start:end],
                input_dir / f"{name}.parquet" / f"from-{start}.parquet",
            )
    return input_dir


@pytest.mark.parametrize("name", CHANGED_TABLES)
def test_partial_rewrite_matches_full_rewrite(
    spark, data_dir, divided_dir, tmp_path, name
):
    def run_job(input_dir: Path) -> tuple[Store, list]:
        store = Store(spark, str(tmp_path / input_dir.name))
        JOBS[name](spark, str(input_dir), store.root)
        return store, [
            collect_sorted_rows(store.read(table)) for table in CHANGED_TABLES[name]
        ]

    with ThreadPoolExecutor() as pool:
        (full_store, expected), (partial_store, actual) = pool.map(
            run_job, [data_dir / "sf0.001", divided_dir]
        )
    assert actual == expected
    assert not any(
        list_shared_files(full_store, table) for table in CHANGED_TABLES[name]
    )
    assert any(
        list_shared_files(partial_store, table) for table in CHANGED_TABLES[name]
    )


@pytest.fixture
def orders_dir(tmp_path) -> Path:
    """Write five ten-row files each for orders and order items, under a path containing a space."""
    requests = [make_request(1, "food_orders DELETE", row_id=12)]
    input_dir = Path(make_input(tmp_path / "two words", app_requests=requests))
    for first_id in range(0, 50, 10):
        ids = range(first_id, first_id + 10)
        add_file(input_dir, "food_orders", [(n, 1, None, "OPEN", 0, NOON) for n in ids])
        add_file(
            input_dir, "order_items", [(n, n or None, 1, 1, 100, NOON) for n in ids]
        )
    return input_dir


def test_cascade_delete_rewrites_one_file_per_table(
    spark, store, orders_dir, many_tasks
):
    for _ in range(2):
        JOBS["delete_orders_cascade"](spark, str(orders_dir), store.root)
        for name in ("food_orders", "order_items"):
            assert read_written_keys(store, name) == [10, 11, *range(13, 20)]
            assert list_shared_files(store, name) == [
                "part-001",
                "part-003",
                "part-004",
                "part-005",
            ]
            assert collect_sorted_rows(store.read(name), "id") == [
                (n,) for n in range(50) if n != 12
            ]


def test_first_rewrite_deduplicates_and_next_avoids_shuffle(spark, store, orders_dir):
    add_file(orders_dir, "order_items", [(40, 40, 1, 1, 100, NOON)] * 2)
    JOBS["delete_orders_cascade"](spark, str(orders_dir), store.root)
    assert list_shared_files(store, "order_items") == [
        "part-001",
        "part-003",
        "part-004",
    ]

    rewrite = Rewrite.of(
        Source(spark, store.root), ORDER_ITEMS, [("id", spark.range(25, 26))]
    )
    assert "Exchange" not in get_physical_plan(rewrite.rows)
    next_store = store.folder("later")
    rewrite.write(next_store, rewrite.rows.filter("id <> 25"))
    assert read_written_keys(next_store, "order_items") == [
        *range(20, 25),
        *range(26, 30),
    ]
    remaining_ids = [(n,) for n in range(50) if n not in (12, 25)]
    assert collect_sorted_rows(next_store.read("order_items"), "id") == remaining_ids


def test_rewrite_without_matching_keys_writes_no_rows(spark, store, orders_dir):
    rewrite = Rewrite.of(
        Source(spark, orders_dir), FOOD_ORDERS, [("id", spark.range(90, 99))]
    )
    rewrite.write(store, rewrite.rows)
    assert read_written_keys(store, "food_orders") == []
    assert store.read("food_orders").count() == 50


def test_rewrite_preserves_partition_column(spark, store, orders_dir):
    orders_df = Source(spark, orders_dir).rows(FOOD_ORDERS)
    store.write("food_orders", orders_df.repartition(3), ["status"])
    rewrite = Rewrite.of(
        Source(spark, store.root), FOOD_ORDERS, [("id", spark.range(1))]
    )
    rewrite.write(store.folder("later"), rewrite.rows)
    assert collect_sorted_rows(
        store.folder("later").read("food_orders")
    ) == collect_sorted_rows(orders_df)


def test_new_listings_keep_unknown_fields_when_existing_files_lack_column(
    spark, store, tmp_path
):
    requests = [
        make_request(1, "listings INSERT", make_listing(_id=oid(2), view="sea"))
    ]
    input_dir = make_input(
        tmp_path, listings=[stored_listing(1)], app_requests=requests
    )
    (existing_file,) = Path(input_dir, "listings.parquet").iterdir()
    pq.write_table(pq.read_table(existing_file).drop_columns("_unknown"), existing_file)

    JOBS["ingest_properties"](spark, input_dir, store.root)
    assert read_written_keys(store, "listings") == [oid(2)]
    actual = collect_sorted_rows(
        store.read("listings"), "_id", "address.city", "_unknown"
    )
    assert actual == [(oid(1), "Elmby", None), (oid(2), "Elmby", '{"view":"sea"}')]
