"""Tests that each job with a reference SQL query matches it on corrupted sample data."""

import inspect
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from mortise.jobs import get_all_jobs
from mortise.sql_text import has_sql, load_sql
from tests.support.frames import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_tuples,
)
from tests.support.inputs import make_input, read_sample, corrupt_tables

JOBS = get_all_jobs()

# Sort columns for jobs that guarantee an output order: ascending (1) or descending (-1).
SORT_ORDERS = {
    "revenue_by_category": {"revenue_cents": -1},
    "student_schedule": {"code": 1},
    "section_roster": {"full_name": 1},
    "credits_per_student": {"credit_hours": -1},
    "nearby_properties": {"distance_m": 1},
    "search_properties": {"score": -1},
    "search_nearby_on_offer": {"matched_terms": -1, "distance_m": 1},
    "listings_by_facets": {"price": 1},
}


@pytest.fixture(scope="module")
def rough_dir(spark, data_dir, tmp_path_factory) -> str:
    return make_input(
        tmp_path_factory.mktemp("rough"),
        corrupt_tables(read_sample(data_dir / "sf0.01")),
    )


@pytest.fixture(scope="module")
def results(request, spark, rough_dir, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected jobs in a thread pool, since one job leaves cores idle between stages."""
    output_root = tmp_path_factory.mktemp("output")

    def run_job(name: str) -> tuple[DataFrame, pa.Table]:
        writes_output = "output_dir" in inspect.signature(JOBS[name]).parameters
        dirs = [rough_dir, str(output_root / name)] if writes_output else [rough_dir]
        result_df = JOBS[name](spark, *dirs)
        return result_df, result_df.toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    job_names = [item.callspec.params["name"] for item in selected]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


def sort_key(row: dict, order: dict[str, int]) -> list:
    return [
        (
            (1,)
            if row[column] is None
            else (0, row[column] if direction > 0 else -row[column])
        )
        for column, direction in order.items()
    ]


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_reference_sql(results, rough_dir, name):
    expected = run_sql(rough_dir, load_sql(name))
    result_df, actual = results[name].result()

    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
    keys = [sort_key(row, SORT_ORDERS.get(name, {})) for row in actual.to_pylist()]
    assert keys == sorted(keys)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
