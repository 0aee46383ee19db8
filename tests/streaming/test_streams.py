"""Streaming results match the batch SQL regardless of batch boundaries, restarts and replays."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from mortise.jobs import get_all_jobs
from mortise.operators.joins import filter_by_key_ranges
from mortise.sql_text import load_sql
from mortise.streaming import tables
from mortise.streaming.estate import stream_inquiry_viewings, stream_unique_users
from mortise.streaming.restaurant import (
    stream_late_parents,
    stream_order_subtotals,
    stream_order_updates,
)
from mortise.streaming.tables import BatchTable
from tests.support.documents import make_appointment, make_inquiry, user
from tests.support.frames import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    collect_tuples,
)
from tests.support.inputs import (
    add_file,
    hours,
    make_input,
    oid,
    read_sample,
    make_request,
    corrupt_tables,
)

FEEDS = {
    "stream_order_subtotals": "order_items",
    "stream_hourly_revenue": "order_items",
    "stream_order_updates": "app_requests",
    "stream_term_credits": "enrollments",
    "stream_validated_inquiries": "app_requests",
    "stream_inquiry_viewings": "app_requests",
}


def stop_after_writing(monkeypatch, run_stream, batch_id: int) -> None:
    """Fail a stream between writing and committing a batch, so that a restart replays the batch."""
    original_write = BatchTable.write

    def write_and_fail(table, df, current_batch_id):
        original_write(table, df, current_batch_id)
        if current_batch_id == batch_id:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "write", write_and_fail)
        run_stream()


@pytest.mark.parametrize(("name", "feed"), FEEDS.items())
def test_restarted_stream_matches_batch_result(
    spark, store, data_dir, tmp_path, monkeypatch, name, feed
):
    monkeypatch.setattr(tables, "BATCHES_PER_GROUP", 2)
    sample = corrupt_tables(read_sample(data_dir / "sf0.001"))
    rows = sample[feed]
    input_dir = make_input(tmp_path, {**sample, feed: rows[0::3]})
    add_file(tmp_path / "input", feed, rows[1::3])

    def run_stream():
        return get_all_jobs()[name](spark, input_dir, store.root, files_per_batch=1)

    stop_after_writing(monkeypatch, run_stream, batch_id=1)
    add_file(tmp_path / "input", feed, rows[2::3] + random.Random(1).sample(rows, 200))
    expected = collect_tuples(run_sql(input_dir, load_sql(name)))
    assert expected
    assert_same_rows(collect_tuples(run_stream()), expected)


def test_email_deduplication_keeps_first_user_to_arrive(
    spark, store, tmp_path, monkeypatch
):
    def make_user_inserts(*id_email_pairs: tuple[int, str]) -> list[dict]:
        return [
            make_request(request_id, "users INSERT", user(email=email))
            for request_id, email in id_email_pairs
        ]

    input_dir = make_input(
        tmp_path,
        app_requests=make_user_inserts((8, "a@x.test"), (7, "a@x.test"), (9, "bad")),
    )
    stop_after_writing(
        monkeypatch, lambda: stream_unique_users(spark, input_dir, store.root), 0
    )
    late_requests = make_user_inserts(
        (1, "a@x.test"), (7, "a@x.test"), (8, "a@x.test"), (2, "A@x.test")
    )
    add_file(tmp_path / "input", "app_requests", late_requests)

    result_df = stream_unique_users(spark, input_dir, store.root)
    assert collect_sorted_rows(result_df) == [("A@x.test", 2, 0), ("a@x.test", 7, 2)]
    quarantined = collect_sorted_rows(
        BatchTable(store, "quarantine/users").read(), "request_id", "outcome"
    )
    assert quarantined == [(1, "duplicate"), (8, "duplicate"), (9, "invalid")]


def test_very_late_file_is_processed_without_overwriting_newer_values(
    spark, store, tmp_path
):
    def make_update(request_id: int, offset_hours: float, **values: object) -> dict:
        return make_request(
            request_id,
            "food_orders UPDATE",
            values,
            row_id=1,
            sent_at=hours(offset_hours),
        )

    orders = [(1, 1, 5, "OPEN")]
    input_dir = make_input(
        tmp_path, food_orders=orders, app_requests=[make_update(1, 9, status="paid")]
    )
    stream_order_updates(spark, input_dir, store.root)
    late_requests = [make_update(2, 1, status="CANCELLED", table_number=None)]
    os.utime(
        add_file(tmp_path / "input", "app_requests", late_requests), (10**9, 10**9)
    )
    assert collect_sorted_rows(stream_order_updates(spark, input_dir, store.root)) == [
        (1, "PAID", None, hours(9))
    ]


def test_appointment_matches_inquiry_from_0_to_72_hours_inclusive(
    spark, store, tmp_path
):
    times = ["01T11:59:59.999", "01T12:00:00", "04T12:00:00", "04T12:00:00.001"]
    appointments = [
        make_appointment(
            attendee_email="OBI@example.test", created_at=f"2025-08-{time}Z"
        )
        for time in times
    ]
    requests = [
        make_request(n, "appointments INSERT", payload)
        for n, payload in enumerate(appointments)
    ]
    input_dir = make_input(
        tmp_path,
        app_requests=[*requests, make_request(9, "inquiries INSERT", make_inquiry())],
    )
    matched_df = stream_inquiry_viewings(spark, input_dir, store.root)
    assert collect_sorted_rows(matched_df, "appointment_request_id", "wait_ms") == [
        (1, 0),
        (2, 72 * 3_600_000),
    ]


def test_batch_table_keeps_latest_row_per_key_across_compactions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_GROUP", 2)
    table = BatchTable(store, "t", key=["k"]).create(
        spark.sql("VALUES (NULL, -1), (9, -1) t(k, v)")
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.write(
            spark.sql(f"VALUES (NULL, {batch_id}), ({batch_id}, 0) t(k, v)"), batch_id
        )
    assert collect_sorted_rows(table.read(before=2)) == [
        (0, 0),
        (1, 0),
        (9, -1),
        (None, 1),
    ]
    assert collect_sorted_rows(table.read(before=3)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (9, -1),
        (None, 2),
    ]
    assert collect_sorted_rows(table.read()) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (9, -1),
        (None, 3),
    ]
    assert store.read("t/compacted-0").count() == 3


def test_deduplicates_boundary_ids_across_batches(spark, store, tmp_path):
    def make_order_items(*ids: int) -> list[tuple]:
        return [(item_id, 1, 1, 1, 1, hours(0)) for item_id in ids]

    boundary_ids = [-(2**63), -1, 63, 2**63 - 1]
    input_dir = make_input(
        tmp_path, food_orders=[(1,)], order_items=make_order_items(*boundary_ids, 63)
    )
    add_file(tmp_path / "input", "order_items", [])
    add_file(
        tmp_path / "input", "order_items", make_order_items(*boundary_ids, -65, 0, 127)
    )
    assert collect_sorted_rows(
        stream_order_subtotals(spark, input_dir, files_per_batch=1)
    ) == [(1, 7, 7, False)]


def test_id_colliding_with_earlier_batch_is_replaced(spark, store, tmp_path):
    requests = [
        make_request(n, "users INSERT", user(_id=oid(5), email=f"{n}@x.test"))
        for n in (2, 1)
    ]
    input_dir = make_input(tmp_path, app_requests=requests[:1])
    stream_unique_users(spark, input_dir, store.root)
    add_file(tmp_path / "input", "app_requests", requests[1:])
    stream_unique_users(spark, input_dir, store.root)
    later_row, earlier_row = collect_sorted_rows(
        BatchTable(store, "users").read(), "request_id", "_id"
    )
    assert earlier_row == (2, oid(5)) and later_row[1] != oid(5)


def test_outlier_key_does_not_widen_key_range_filter(spark):
    batch_df = spark.sql(
        "VALUES (3L), (90000L), (90002L), (9000000000L), (NULL) AS batch(id)"
    )
    filtered_df = filter_by_key_ranges(spark.range(100_000), "id", batch_df)
    assert collect_sorted_rows(filtered_df) == [(3,), (90_000,), (90_001,), (90_002,)]
    assert filter_by_key_ranges(spark.range(9), "id", batch_df.limit(0)).isEmpty()


def test_child_rows_wait_for_late_parents_across_batches_and_restart(
    spark, store, data_dir, tmp_path, monkeypatch
):
    sample = corrupt_tables(read_sample(data_dir / "sf0.001"))
    streamed_tables = ["diners", "reservations", "food_orders", "order_items"]
    input_dir = make_input(
        tmp_path, sample | {name: sample[name][0::3] for name in streamed_tables}
    )

    def run_stream():
        return stream_late_parents(spark, input_dir, store.root, files_per_batch=1)

    for name in streamed_tables:
        add_file(tmp_path / "input", name, sample[name][1::3])
    stop_after_writing(monkeypatch, run_stream, batch_id=1)
    for name in streamed_tables:
        add_file(tmp_path / "input", name, sample[name][2::3])
    assert_same_rows(
        collect_tuples(run_stream()),
        collect_tuples(run_sql(input_dir, load_sql("stream_late_parents"))),
    )

    def read_with_batch_ids(name: str):
        return spark.read.parquet(*store.locations(f"{name}/group-0/*").values())

    for child, foreign_key, parent in [
        ("food_orders", "customer_id", "diners"),
        ("order_items", "order_id", "food_orders"),
    ]:
        parent_batch_ids = dict(
            collect_tuples(read_with_batch_ids(parent), "id", "_batch")
        )
        assert all(
            parent_batch_ids[key] <= batch_id
            for key, batch_id in collect_tuples(
                read_with_batch_ids(child), foreign_key, "_batch"
            )
        )


def test_late_row_does_not_widen_batch_read_range(spark, store):
    table = BatchTable(store, "times", along="id").create(spark.range(0, 10**7, 100))
    batch_df = spark.createDataFrame([(500,), (9_000_000,), (9_000_200,)], "id bigint")
    actual_ids = [
        value
        for (value,) in collect_sorted_rows(table.read_near(batch_df, 0, margin=100))
    ]
    assert actual_ids == [400, 500, 600, *range(8_999_900, 9_000_400, 100)]


def test_deduplicates_redelivered_rows_without_state_store(spark, store, tmp_path):
    def make_diner(diner_id):
        return diner_id, "Ida Quill", "+999000", None, hours(0)

    orders = [
        (1, 1, 1, "open"),
        (2, 2, 1, "OPEN"),
        (3, 3, 1, "OPEN"),
        (4, 1, 1, "LOST"),
    ]
    orders = [(*order, 0, hours(0)) for order in [*orders, (None, 1, 1, "OPEN")]]
    input_dir = make_input(tmp_path, diners=[make_diner(1)], food_orders=orders * 2)
    stream_late_parents(spark, input_dir, store.root)
    add_file(tmp_path / "input", "diners", [make_diner(1), make_diner(2)])
    add_file(tmp_path / "input", "food_orders", orders)
    assert collect_sorted_rows(stream_late_parents(spark, input_dir, store.root)) == [
        ("diners", 1, "stored", None),
        ("diners", 2, "stored", None),
        ("food_orders", 1, "stored", None),
        ("food_orders", 2, "stored", None),
        ("food_orders", 3, "waiting", "customer_id"),
        ("food_orders", 4, "invalid", None),
        ("food_orders", None, "invalid", None),
    ]
    assert (
        collect_sorted_rows(BatchTable(store, "food_orders").read(), "status")
        == [("OPEN",)] * 2
    )
    assert "state" not in os.listdir(tmp_path / "output" / "checkpoints" / "references")
