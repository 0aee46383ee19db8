"""Indexes and layouts are reused while their input is unchanged and never serve stale data."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from mortise import Source
from mortise.jobs import get_all_jobs
from mortise.plans.estate import indexes, places, search
from mortise.plans.estate.upkeep import maintain_listing_indexes
from mortise.schemas.estate import LISTINGS
from tests.support.documents import make_listing, point, stored_listing
from tests.support.frames import assert_same_rows, collect_sorted_rows, collect_tuples
from tests.support.inputs import add_file, make_input, oid, make_request


def list_store_paths(store) -> set[Path]:
    return set(Path(urlparse(store.root).path).rglob("*"))


@pytest.mark.parametrize(
    ("by_index", "by_scan", "name"),
    [
        (search.search_text_index, search.search_properties, "indexes/text"),
        (places.search_location_index, places.nearby_properties, "indexes/location"),
    ],
)
def test_index_stays_in_sync_with_listings(
    spark, store, tmp_path, by_index, by_scan, name
):
    def assert_index_matches_scan(input_dir: str, expected_count: int) -> None:
        result = by_index(spark, input_dir, store.root)
        assert_same_rows(
            collect_tuples(result),
            collect_tuples(by_scan(spark, input_dir), *result.columns),
        )
        assert result.count() == expected_count

    initial_dir = make_input(tmp_path, listings=[stored_listing(1), stored_listing(2)])
    assert_index_matches_scan(initial_dir, 2)
    base_location = store.location(name)
    paths_before = list_store_paths(store)
    assert_index_matches_scan(initial_dir, 2)
    assert list_store_paths(store) == paths_before

    add_file(tmp_path / "input", "listings", [stored_listing(3), stored_listing(4)])
    assert_index_matches_scan(initial_dir, 4)
    moved_listing = stored_listing(3, description="Bare", location=point(9.0, 9.0))
    updated_listings = [stored_listing(1), moved_listing, stored_listing(4, price=1.0)]
    assert_index_matches_scan(
        make_input(tmp_path / "later", listings=updated_listings), 2
    )
    assert store.location(name) == base_location
    assert (oid(1),) not in collect_sorted_rows(
        store.read(f"{name}_changes/since-v000001"), "_id"
    )


def test_index_maintenance_resumes_after_interruption_and_rerun_writes_nothing(
    spark, store, tmp_path, monkeypatch
):
    requests = [
        make_request(1, "listings UPDATE", {"_id": oid(2), "description": "Bare"}),
        make_request(
            2, "listings INSERT", make_listing(_id=oid(1), location=point(9.0, 9.0))
        ),
        make_request(3, "listings INSERT", make_listing(_id=oid(2))),
    ]
    input_dir = make_input(
        tmp_path, listings=[stored_listing(1)], app_requests=requests
    )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(indexes.ListingIndex, "update", interrupt)
        maintain_listing_indexes(spark, input_dir, store.root)
    rows = collect_sorted_rows(maintain_listing_indexes(spark, input_dir, store.root))
    assert [(stage, kind, int(key, 16)) for stage, kind, key, *_ in rows] == [
        ("edited", "radius", 2),
        ("edited", "text", 1),
        ("stored", "radius", 1),
        ("stored", "text", 1),
        ("upserted", "radius", 2),
        ("upserted", "text", 1),
        ("upserted", "text", 2),
    ]
    paths_before = list_store_paths(store)
    assert (
        collect_sorted_rows(maintain_listing_indexes(spark, input_dir, store.root))
        == rows
    )
    assert list_store_paths(store) == paths_before


@pytest.mark.parametrize(
    "name", ["menu_item_sales", "term_sections", "listings_by_facets", "agent_schedule"]
)
def test_repeated_lookup_writes_nothing(spark, store, data_dir, name):
    def run_lookup() -> list[tuple]:
        return collect_sorted_rows(
            get_all_jobs()[name](spark, str(data_dir / "sf0.001"), store.root)
        )

    rows = run_lookup()
    paths_before = list_store_paths(store)
    assert rows and run_lookup() == rows and list_store_paths(store) == paths_before


def test_lookup_includes_rows_added_after_layout_was_built(spark, store, tmp_path):
    input_dir = make_input(tmp_path, listings=[stored_listing(1)])
    for expected_count in (1, 2):
        result = get_all_jobs()["listings_in_city"](
            spark, input_dir, store.root, city="Elmby"
        )
        assert result.count() == expected_count
        add_file(tmp_path / "input", "listings", [stored_listing(expected_count + 1)])


def test_incremental_update_computes_digests_only_for_batch(
    spark, store, tmp_path, monkeypatch
):
    requests = [
        make_request(1, "listings UPDATE", {"_id": oid(2), "description": "Bare"}),
        make_request(2, "listings INSERT", make_listing(_id=oid(50))),
    ]
    input_dir = make_input(
        tmp_path, listings=list(map(stored_listing, range(30))), app_requests=requests
    )
    original_digest = indexes.ListingIndex._digest
    row_counts = []

    def digest_spy(index, listings):
        row_counts.append(listings.count())
        return original_digest(index, listings)

    monkeypatch.setattr(indexes.ListingIndex, "_digest", digest_spy)
    maintain_listing_indexes(spark, input_dir, store.root)
    assert row_counts == [30, 30, 1, 1, 1, 1]


def test_index_parts_are_compacted_by_size_then_into_base(
    spark, store, data_dir, monkeypatch
):
    listings = Source(spark, str(data_dir / "sf0.01")).rows(
        LISTINGS, "title", "description"
    )
    ids = [key for (key,) in collect_sorted_rows(listings, "_id")]
    index = indexes.text_index(store)
    index.build(listings, "start")

    def update_titles(batch_ids: list[str], title: str) -> list[str]:
        nonlocal listings
        batch = listings.filter(listings["_id"].isin(batch_ids)).selectExpr(
            "_id", f"'{title}'", "description"
        )
        batch = batch.toDF(*listings.columns)
        listings = store.write(
            "current", listings.filter(~listings["_id"].isin(batch_ids)).union(batch)
        )
        index.update(batch.select("_id"), batch, title)
        return index._parts()

    (large_part,) = update_titles(ids[:400], "first")
    assert update_titles(ids[:1], "second")[:-1] == [large_part]
    assert update_titles(ids[:2], "third")[:-1] == [large_part]
    assert collect_sorted_rows(index.read()) == collect_sorted_rows(
        index.entries(listings)
    )

    monkeypatch.setattr(indexes, "BYTES_WORTH_MERGING", 0)
    assert update_titles(ids[300:900], "fourth") == []
    assert index.is_current("fourth")
    assert collect_sorted_rows(index.follow(listings, "later")) == collect_sorted_rows(
        index.entries(listings)
    )
