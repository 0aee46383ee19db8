"""Clients can send duplicate ``_id`` values, which must not skew documents into a single task."""

import pytest

from mortise.jobs import get_all_jobs
from mortise.plans.estate.arrivals import with_ids
from tests.support.documents import make_inquiry
from tests.support.frames import sort_rows, collect_sorted_rows, with_settings
from tests.support.inputs import make_input, oid, make_request

LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def generated_id(request_id: int) -> str:
    return f"ff{request_id:022x}"


@pytest.mark.parametrize("sharing", [600, 800])
def test_ingest_avoids_skew_on_duplicate_ids(spark, store, tmp_path, sharing):
    # Synthetic skew: most or all inquiries share one ID, and any other ID appears twice.
    supplied_ids = {n: oid(0 if n < sharing else n // 2) for n in range(800)}
    requests = [
        make_request(n, "inquiries INSERT", make_inquiry(_id=doc_id))
        for n, doc_id in supplied_ids.items()
    ]
    input_dir = make_input(tmp_path, app_requests=requests)
    with with_settings(spark, LARGE_INPUT_SETTINGS):
        get_all_jobs()["ingest_inquiries"](spark, input_dir, store.root)

    stored = store.read("inquiries")
    first_occurrences = {0, *range(sharing, 800, 2)}
    expected = [
        (doc_id if n in first_occurrences else generated_id(n),)
        for n, doc_id in supplied_ids.items()
    ]
    assert collect_sorted_rows(stored, "_id") == sorted(expected)
    rows_per_task = stored.groupBy("_metadata.file_name").count()
    assert (
        max(count for (count,) in collect_sorted_rows(rows_per_task, "count"))
        < len(supplied_ids) / 3
    )


@pytest.mark.usefixtures("many_tasks")
def test_duplicate_and_null_request_ids_do_not_add_or_drop_documents(spark):
    cases = [
        (1, oid(7), oid(7)),
        (1, oid(7), oid(7)),
        (2, oid(7), generated_id(2)),
        (2, oid(7), generated_id(2)),
        (2, oid(8), oid(8)),
        (3, None, generated_id(3)),
        (None, oid(7), None),
        (None, oid(9), None),
    ]
    accepted = spark.createDataFrame(
        [case[:2] for case in cases], "request_id bigint, _id string"
    )
    expected = sort_rows(
        (request_id, expected_id) for request_id, _, expected_id in cases
    )
    assert collect_sorted_rows(with_ids(accepted), "request_id", "_id") == expected
