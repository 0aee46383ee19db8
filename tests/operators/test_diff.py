"""Tests for diffing two versions of a table."""

import pytest

from mortise.operators.diff import apply_diff, diff_rows
from tests.support.frames import get_physical_plan, collect_sorted_rows


@pytest.mark.usefixtures("many_tasks")
def test_diff_builds_structs_only_for_changed_rows(spark):
    schema = "id bigint, b string, a int, note string"
    old = [
        (1, "x", 1, "p"),
        (2, None, 2, "p"),
        (3, None, None, None),
        (5, None, 5, "p"),
    ]
    new = [(1, "x", 1, "p"), (2, "", 3, "q"), (4, None, None, None), (5, None, 5, "p")]
    old, new = (spark.createDataFrame(rows, schema) for rows in (old, new))
    changes = diff_rows(old, new, "id", ["b", "a"])
    assert "struct(" not in get_physical_plan(changes).split("FullOuter")[-1]
    assert collect_sorted_rows(changes, "id", "change", "changed_columns") == [
        (2, "updated", "a,b"),
        (3, "deleted", None),
        (4, "inserted", None),
    ]
    assert collect_sorted_rows(apply_diff(old, changes, "id")) == collect_sorted_rows(
        new
    )
    assert diff_rows(old, old, "id", ["b", "a"]).isEmpty()
