"""Tests that per-document metadata is broadcast only when it fits the size limit."""

import pytest

from mortise.llm import marks
from tests.llm.corpus import documents
from tests.support.frames import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcast_limit_changes_join_strategy_but_not_results(
    spark, many_tasks, monkeypatch, limit, join
):
    monkeypatch.setattr(marks, "MAX_BROADCAST_BYTES", limit)
    docs_df = documents(spark, ["a", "b", "c", (None, "d")])
    result_df = marks.drop_rows_by_id(
        docs_df, spark.sql("VALUES (1), (1), (NULL), (7)"), "doc_id"
    )
    assert collect_sorted_rows(result_df) == [(0, "a"), (2, "c"), (None, "d")]
    assert join in get_physical_plan(result_df)
