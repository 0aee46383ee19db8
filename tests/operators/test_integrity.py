"""Tests for constraints, defaults and referential actions on DataFrames."""

from datetime import date, datetime

import pytest

from mortise.functions.clock import timestamp_literal
from mortise.operators import admission, constraints, referential
from mortise.schemas.campus import (
    CAMPUS_TABLES,
    COURSES,
    INSTRUCTORS,
    SECTIONS,
    STUDENTS,
    TERMS,
)
from mortise.schemas.restaurant import DINERS, MENU_ITEMS, RESTAURANT_TABLES
from mortise.schemas.tables import OnDelete
from tests.support.frames import collect_sorted_rows

FOREIGN_KEYS = [
    pytest.param(table, fk, id=f"{table.name}.{fk.column}")
    for table in RESTAURANT_TABLES + CAMPUS_TABLES
    for fk in table.foreign_keys
]


@pytest.mark.parametrize(
    ("table", "column", "passing", "failing"),
    [
        (COURSES, "credit_hours", [1, 6], [0, 7, None]),
        (SECTIONS, "capacity", [1], [0]),
        (DINERS, "phone", ["", "🏡" * 20], ["９" * 21]),
        (DINERS, "email", [None], ["x" * 256]),
        (MENU_ITEMS, "price_cents", [0, 2**32 - 1], [-1, 2**32]),
        (MENU_ITEMS, "category", ["main", "DRÍNK"], [" MAIN", "", None]),
    ],
)
def test_row_rules_at_boundary_values(spark, table, column, passing, failing):
    schema = f"id bigint, {column} {table.column(column).type}"
    df = spark.createDataFrame(list(enumerate(failing + passing)), schema)
    rules = [rule for rule in constraints.row_rules(table) if rule.column == column]
    violations = collect_sorted_rows(constraints.check_rows(df, "id", rules), "row_id")
    assert violations == [(n,) for n in range(len(failing))]


def test_rejected_row_keeps_first_outcome_and_all_its_reasons(spark):
    day = date(2025, 1, 1)
    terms_df = spark.createDataFrame(
        [(1, None, day, day), (2, "T", day, date(2026, 1, 1))], TERMS.ddl
    )
    validated_df = admission.reject_invalid(
        admission.mark_all_accepted(terms_df), TERMS
    )
    validated_df = admission.reject_orphans(validated_df, {"id": spark.range(0)})
    assert collect_sorted_rows(validated_df, "id", "outcome", "reasons") == [
        (1, "invalid", ["name: required", "end_date: date_order"]),
        (2, "orphan", ["id: unknown"]),
    ]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    now = timestamp_literal(datetime(2025, 5, 1, 0, 30))
    omitted_df = spark.createDataFrame([("Ida",)], "full_name string")
    null_df = spark.createDataFrame([("Ida", None)], "full_name string, hired_at date")
    filled = [
        admission.apply_defaults(df, INSTRUCTORS, now).first()
        for df in (omitted_df, null_df)
    ]
    assert [(row.email, row.hired_at) for row in filled] == [
        (None, date(2025, 5, 1)),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("refuse", "refused"),
    [
        (admission.refuse_duplicates, [2, 3, 6, 7]),
        (admission.refuse_duplicates_in_turn, [2, 6]),
    ],
)
def test_rejected_duplicate_blocks_later_rows_unless_checked_sequentially(
    spark, refuse, refused
):
    schema = "id bigint, student_no string, email string"
    rows = [(1, "A", "a"), (2, "A", "b"), (3, "B", "b"), (4, "C", None), (5, "D", None)]
    rows += [(6, "E", "stored"), (7, "E", "e")]
    stored_df = spark.createDataFrame([(9, "Y", "stored"), (10, "Z", None)], schema)
    validated_df = admission.mark_all_accepted(spark.createDataFrame(rows, schema))
    validated_df = refuse(validated_df, STUDENTS.unique, "id", stored_df)
    assert [
        key for (key,) in collect_sorted_rows(admission.refused(validated_df), "id")
    ] == refused


@pytest.mark.parametrize(("child", "link"), FOREIGN_KEYS)
def test_foreign_key_cascades_updates_and_applies_on_delete_action(spark, child, link):
    parent = link.parent
    db = {
        parent: spark.range(1, 4),
        child: spark.sql(
            f"VALUES (7L, 1L), (8L, 2L), (9L, 4L) AS child(id, {link.column})"
        ),
    }
    rekeyed = referential.apply_rekeys(db, parent, spark.sql("VALUES (1L, 10L)"))
    assert collect_sorted_rows(rekeyed[parent]) == [(2,), (3,), (10,)]
    assert collect_sorted_rows(rekeyed[child]) == [(7, 10), (8, 2), (9, 4)]

    validated_df = referential.validate_deletes(
        db, parent, spark.sql("VALUES 1L, 3L, 4L")
    )
    updated_db = {
        **db,
        **referential.apply_deletes(
            db, {parent: referential.get_deleted_keys(validated_df)}
        ),
    }
    assert (
        collect_sorted_rows(updated_db[parent]),
        collect_sorted_rows(updated_db[child]),
    ) == {
        OnDelete.RESTRICT: ([(1,), (2,)], [(7, 1), (8, 2), (9, 4)]),
        OnDelete.CASCADE: ([(2,)], [(8, 2), (9, 4)]),
        OnDelete.SET_NULL: ([(2,)], [(7, None), (8, 2), (9, 4)]),
    }[
        link.on_delete
    ]


def test_validate_rekeys_reports_rejection_reasons(spark):
    cases = [
        (9, 10, "no such row"),
        (1, 10, None),
        (1, 11, "an earlier request names this row"),
        (2, 10, "an earlier request wants the new id"),
        (3, 1, "the new id is in use"),
        (4, None, "no new id"),
        (5, 11, None),
    ]
    requests_df = spark.createDataFrame(
        [(n, old_id, new_id) for n, (old_id, new_id, _) in enumerate(cases)],
        "request_id bigint, row_id bigint, new_id bigint",
    )
    validated_df = referential.validate_rekeys(requests_df, spark.range(1, 6))
    assert [row[1:] for row in collect_sorted_rows(validated_df)] == cases
