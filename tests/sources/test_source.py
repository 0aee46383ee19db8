"""Tests for reading input directories."""

from datetime import date

from mortise import Source
from mortise.operators.admission import mark_all_accepted
from mortise.plans.loading import DatabaseLoad
from mortise.schemas.campus import ENROLLMENTS, STUDENTS
from mortise.streaming.runner import process_available_batches
from tests.support.frames import get_physical_plan, collect_sorted_rows
from tests.support.inputs import add_file, make_input, make_request


def test_source_deduplicates_rows_and_prunes_columns(spark, tmp_path):
    source = Source(
        spark, make_input(tmp_path, enrollments=[(1, 5, 7)] * 3 + [(2, 5, 7)])
    )
    df = source.rows(ENROLLMENTS, "student_id")
    assert collect_sorted_rows(df) == [(1, 5), (2, 5)]
    assert "ReadSchema: struct<id:bigint,student_id:bigint>" in get_physical_plan(df)


def test_requested_keys_are_distinct_and_non_null(spark, tmp_path):
    requests = [
        make_request(n, "students FIND", row_id=key)
        for n, key in enumerate([4, 4, None])
    ]
    requests += [
        make_request(8, "students DELETE", row_id=5),
        make_request(9, "sections FIND", row_id=6),
    ]
    source = Source(spark, make_input(tmp_path, app_requests=requests))
    assert collect_sorted_rows(source.requested_keys(STUDENTS, "FIND")) == [(4,)]


def test_file_added_during_job_is_deferred_to_next_run(spark, tmp_path):
    input_dir = make_input(tmp_path, students=[(1,)])
    source = Source(spark, input_dir)
    original_fingerprint = source.fingerprint([STUDENTS])
    assert source.rows(STUDENTS).count() == 1

    add_file(tmp_path / "input", "students", [(2,)])
    assert source.keys(STUDENTS).count() == 1
    assert Source(spark, input_dir).fingerprint([STUDENTS]) != original_fingerprint


def test_single_file_table_can_be_streamed(spark, store, data_dir):
    source = Source(spark, str(data_dir / "sf0.001"))
    counts = []
    stream_df = source.stream(ENROLLMENTS, files_per_batch=1)
    for _ in range(2):
        process_available_batches(
            stream_df,
            store,
            "count",
            lambda batch_df, _: counts.append(batch_df.count()),
        )
    assert sum(counts) == source.delivered(ENROLLMENTS).count()


def test_loaded_feed_skips_deduplication_until_modified(spark, store, tmp_path):
    enrollment = (1, 5, 7, date(2025, 1, 1))
    source = Source(spark, make_input(tmp_path, enrollments=[enrollment, enrollment]))
    load = DatabaseLoad(source, store, "campus", [ENROLLMENTS])
    load.write(ENROLLMENTS, mark_all_accepted(source.rows(ENROLLMENTS)))
    loaded_df = Source(spark, store.root).rows(ENROLLMENTS, "student_id")
    assert collect_sorted_rows(loaded_df) == [
        (1, 5)
    ] and "Exchange" not in get_physical_plan(loaded_df)

    store.append(
        ENROLLMENTS.name, source.rows(ENROLLMENTS), store.parts(ENROLLMENTS.name)
    )
    assert collect_sorted_rows(Source(spark, store.root).keys(ENROLLMENTS)) == [(1,)]
    store.write(ENROLLMENTS.name, source.delivered(ENROLLMENTS))
    assert collect_sorted_rows(Source(spark, store.root).keys(ENROLLMENTS)) == [(1,)]
