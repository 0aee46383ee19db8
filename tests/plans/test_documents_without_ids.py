"""Most documents arrive without an ``_id``; joining on the null key would skew them to one task."""

import pytest

from mortise.jobs import get_all_jobs
from tests.support.documents import make_inquiry, make_listing, stored_listing
from tests.support.frames import collect_sorted_rows
from tests.support.inputs import make_input, oid, make_request

ID_OVERRIDES = [{}, {"_id": oid(7)}, {}, {"_id": oid(7)}]
INQUIRIES = [
    make_request(n, "inquiries INSERT", make_inquiry(**fields))
    for n, fields in enumerate(ID_OVERRIDES, 1)
]
INQUIRY_IDS = [(oid(7),), *((f"ff{request_id:022x}",) for request_id in (1, 3, 4))]
LISTINGS = [
    make_request(n, "listings INSERT", make_listing(**fields))
    for n, fields in enumerate(ID_OVERRIDES, 5)
]


@pytest.fixture
def joined_without_id(spark, monkeypatch) -> list[int]:
    """Record the number of left-side rows with a null key in each left join on ``_id``."""
    null_counts, df_class = [], type(spark.range(0))
    original_join = df_class.join

    def spy_join(df, other, on=None, how=None):
        if how == "left" and isinstance(on, list) and on == ["_id"]:
            null_counts.append(df.filter("_id IS NULL").count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(df_class, "join", spy_join)
    return null_counts


def test_stream_excludes_null_ids_from_joins(spark, store, tmp_path, joined_without_id):
    input_dir = make_input(tmp_path, app_requests=INQUIRIES)
    get_all_jobs()["stream_validated_inquiries"](spark, input_dir, store.root)
    assert (
        collect_sorted_rows(store.read("inquiries/group-0/batch-0"), "_id")
        == INQUIRY_IDS
    )
    assert set(joined_without_id) == {0}


def test_replay_excludes_null_ids_from_joins(spark, tmp_path, joined_without_id):
    input_dir = make_input(
        tmp_path, app_requests=INQUIRIES + LISTINGS, listings=[stored_listing(7)]
    )
    outcomes = collect_sorted_rows(
        get_all_jobs()["replay_write_log"](spark, input_dir), "request_id", "outcome"
    )
    assert outcomes == [
        (n, "duplicate" if n in (6, 8) else "accepted") for n in range(1, 9)
    ]
    assert set(joined_without_id) == {0}


def test_load_excludes_null_ids_from_joins(spark, tmp_path, joined_without_id):
    input_dir = make_input(tmp_path, app_requests=INQUIRIES + LISTINGS)
    assert collect_sorted_rows(get_all_jobs()["estate_load"](spark, input_dir)) == [
        ("inquiries", "accepted", 4, 1),
        ("listings", "accepted", 3, 5),
        ("listings", "duplicate", 1, 8),
    ]
    assert set(joined_without_id) == {0}


def test_layout_excludes_null_ids_from_joins(spark, tmp_path, joined_without_id):
    latest = get_all_jobs()["latest_inquiries"](
        spark, make_input(tmp_path, app_requests=INQUIRIES)
    )
    assert collect_sorted_rows(latest, "position", "request_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert set(joined_without_id) == {0}


def test_ingest_excludes_null_ids_from_joins(spark, store, tmp_path, joined_without_id):
    get_all_jobs()["ingest_inquiries"](
        spark, make_input(tmp_path, app_requests=INQUIRIES), store.root
    )
    assert collect_sorted_rows(store.read("inquiries"), "_id") == INQUIRY_IDS
    assert set(joined_without_id) == {0}
