"""Replay the write log against the campus database."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from mortise.operators import admission
from mortise.operators.joins import flag_matches
from mortise.operators.key_log import Settlement
from mortise.operators.lifetimes import (
    INSERTED,
    MAX_TIME,
    STORED,
    clashing_inserts,
    expire_rows,
    build_history,
    with_min_live_id,
)
from mortise.operators.merge import update_by_key
from mortise.plans.campus.staff import STAFF_PAYLOADS, validate_staff_inserts
from mortise.plans.replay.steps import Replay, get_final_tables
from mortise.plans.writing import screen_inserts
from mortise.schemas.campus import (
    CAMPUS_TABLES,
    COURSES,
    DEPARTMENTS,
    ENROLLMENTS,
    GRADE_POSTING,
    INSTRUCTORS,
    NEW_ENROLLMENT,
    NEW_SECTION,
    NEW_STUDENT,
    SECTIONS,
    STUDENTS,
    TERMS,
)
from mortise.schemas.tables import Table
from mortise.session import run_in_parallel
from mortise.sources.scratch import materialize, materialize_all

_PARENTS = (DEPARTMENTS, INSTRUCTORS, TERMS, COURSES, SECTIONS)
_PAYLOADS = {STUDENTS: NEW_STUDENT, SECTIONS: NEW_SECTION, ENROLLMENTS: NEW_ENROLLMENT}


def _admit(replay: Replay, table: Table) -> DataFrame:
    if table in STAFF_PAYLOADS:
        validated = admission.reject_invalid(
            validate_staff_inserts(replay.source, table), table, [table.key]
        )
    else:
        validated = screen_inserts(
            replay.source.requests(table.name, "INSERT"), table, _PAYLOADS[table]
        )
    return replay.admit(table, validated)


def _finalize_inserts(
    replay: Replay, history: DataFrame, judged: DataFrame
) -> DataFrame:
    """Record the final insert outcomes and drop rejected inserts from the table's history."""
    judged = materialize(judged)
    replay.record(judged)
    stored = history.filter(STORED)
    return stored.unionByName(admission.accepted(judged).select(*history.columns))


def _replay_students(replay: Replay, students: DataFrame) -> DataFrame:
    students = expire_rows(students, "id", replay.deaths(STUDENTS, students))
    inserts = admission.mark_all_accepted(students.filter(INSERTED))
    inserts = flag_matches(
        inserts, "request_id", clashing_inserts(students, STUDENTS.unique), "clash"
    )
    inserts = admission.refuse(
        inserts, admission.DUPLICATE, {"not unique": col("clash")}
    )
    students = _finalize_inserts(replay, students, inserts)
    replay.record_deletes(STUDENTS, students)
    return students


def _replay_enrollments(
    replay: Replay, inserts: DataFrame, students: DataFrame, settlement: Settlement
) -> DataFrame:
    inserts = with_min_live_id(
        inserts.drop("student_id"), students, "student_no", "student_id"
    )
    history = build_history(*materialize_all(replay.source.rows(ENROLLMENTS), inserts))

    # An enrollment is only deleted along with its student or section, so keep the first per pair.
    # Sections are compared by row identity, which is stable across id changes.
    enrollments = settlement.with_fate(
        settlement.without_refused(history), "section_id", SECTIONS
    )
    enrollments = enrollments.withColumn("section", col("fate.row"))
    validated = admission.refuse(
        admission.mark_all_accepted(enrollments.filter(INSERTED)),
        admission.ORPHAN,
        {"student_no: unknown": isnull("student_id")},
    )
    validated = admission.refuse_duplicates(
        materialize(validated),
        [("student_id", "section")],
        "request_id",
        enrollments.filter(STORED),
    )
    history = settlement.apply(
        ENROLLMENTS, _finalize_inserts(replay, history, validated)
    )
    history = expire_rows(
        history,
        "student_id",
        students.filter(f"died < {MAX_TIME}L").select("id", "died"),
    )

    updates = admission.judge_payloads(
        replay.requests(ENROLLMENTS, "UPDATE"), GRADE_POSTING
    )
    return update_by_key(
        history, replay.edits(updates, history, ["grade"]), "id", ["grade"]
    )


def replay_campus(replay: Replay) -> dict[str, DataFrame]:
    """Return the final state of the seven tables. Departments and instructors start empty."""
    source = replay.source
    insert_tasks = {
        table: partial(_admit, replay, table) for table in (*STAFF_PAYLOADS, *_PAYLOADS)
    }
    inserts = run_in_parallel(source.spark, insert_tasks)

    def read_stored(table: Table) -> DataFrame:
        return (
            source.rows(table)
            if table.landed
            else inserts[table].select(*table.names).limit(0)
        )

    db = {
        table: build_history(read_stored(table), inserts.get(table))
        for table in CAMPUS_TABLES
    }
    requests = [df for table, df in inserts.items() if table is not STUDENTS]
    requests.append(replay.key_requests(_PARENTS, [SECTIONS]))
    # Students are independent of sections and their ancestor tables, so replay them in parallel.
    students, settlement = run_in_parallel(
        source.spark,
        {
            "students": partial(_replay_students, replay, db[STUDENTS]),
            "sections": partial(replay.settle, requests, db, _PARENTS),
        },
    ).values()

    is_pending = admission.is_accepted() & (col("target") == ENROLLMENTS.name)
    replay.record(settlement.verdicts.filter(~is_pending))
    histories = {table: settlement.apply(table, db[table]) for table in _PARENTS}
    enrollments = _replay_enrollments(
        replay, inserts[ENROLLMENTS], students, settlement
    )
    return get_final_tables({**histories, STUDENTS: students, ENROLLMENTS: enrollments})
