"""Jobs that process the applications' insert requests for students, sections and enrollments.

Each job returns one row per request. Accepted rows get consecutive ids in arrival order, starting
above the table's maximum id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from mortise.operators import admission
from mortise.operators.admission import null_unless_accepted
from mortise.operators.joins import lookup
from mortise.plans.writing import append_accepted, screen_inserts
from mortise.schemas.campus import (
    COURSES,
    ENROLLMENTS,
    INSTRUCTORS,
    NEW_ENROLLMENT,
    NEW_SECTION,
    NEW_STUDENT,
    SECTIONS,
    STUDENTS,
    TERMS,
)
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store


def _append_students(source: Source, store: Store) -> DataFrame:
    validated = screen_inserts(
        source.requests(STUDENTS.name, "INSERT"), STUDENTS, NEW_STUDENT
    )
    validated = admission.refuse_duplicates_in_turn(
        materialize(validated),
        STUDENTS.unique,
        "request_id",
        source.delivered(STUDENTS),
    )
    return append_accepted(source, store, STUDENTS, validated)


def insert_students(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new students with the same result as inserting them sequentially.

    Student number and email are both unique keys. A request is a ``duplicate`` only of a stored
    student or of an earlier *accepted* request, so in a chain of conflicts every other request is
    accepted. Writes ``students`` and its quarantine. Columns: ``request_id, outcome, id,
    student_no, email, enrolled_at``.
    """
    results = _append_students(*open_folders(spark, input_dir, output_dir))
    return results.select(
        "request_id",
        "outcome",
        *null_unless_accepted("id", "student_no", "email", "enrolled_at"),
    )


def insert_sections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new sections, with a default capacity of 30.

    Course, term and any instructor must exist, or the request is an ``orphan``; the section code
    must be unique within its course and term, or it is a ``duplicate``. Writes ``sections`` and its
    quarantine. Columns: ``request_id, outcome, id, course_id, term_id, section_code,
    instructor_id, capacity``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    parent_keys = {
        "course_id": source.keys(COURSES),
        "term_id": source.keys(TERMS),
        "instructor_id": source.requested_keys(INSTRUCTORS, "INSERT"),
    }
    validated = screen_inserts(
        source.requests(SECTIONS.name, "INSERT"), SECTIONS, NEW_SECTION
    )
    validated = materialize(admission.reject_orphans(validated, parent_keys))
    validated = admission.refuse_duplicates(
        validated, SECTIONS.unique, "request_id", source.delivered(SECTIONS)
    )
    return append_accepted(source, store, SECTIONS, validated).select(
        "request_id",
        "outcome",
        *null_unless_accepted(
            "id", "course_id", "term_id", "section_code", "instructor_id", "capacity"
        ),
    )


def insert_enrollments_by_student_no(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append enrollments that identify their student by student number.

    New students are inserted first, so a number can resolve to a newly generated id. If several
    students share a number, the lowest id is used. Section capacity is not enforced.
    Writes ``students``, ``enrollments`` and their quarantines. Columns: ``request_id, outcome,
    student_id, section_id``; the last two are populated only for accepted and duplicate rows.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    requests = source.requests(ENROLLMENTS.name, "INSERT")
    validated = store.side_by_side(
        {
            STUDENTS: lambda: _append_students(source, store),
            ENROLLMENTS: lambda: materialize(
                screen_inserts(requests, ENROLLMENTS, NEW_ENROLLMENT)
            ),
        }
    )[ENROLLMENTS]

    student_ids = (
        store.read(STUDENTS.name)
        .groupBy("student_no")
        .agg(F.min("id").alias("student_id"))
    )
    validated = lookup(validated.drop("student_id"), student_ids, "student_no", "left")
    validated = admission.refuse(
        validated, admission.ORPHAN, {"student_no: unknown": isnull("student_id")}
    )
    validated = materialize(
        admission.reject_orphans(validated, {"section_id": source.keys(SECTIONS)})
    )
    validated = admission.refuse_duplicates(
        validated, ENROLLMENTS.unique, "request_id", source.delivered(ENROLLMENTS)
    )
    append_accepted(source, store, ENROLLMENTS, validated)

    is_resolved = col("outcome").isin(admission.ACCEPTED, admission.DUPLICATE)
    key_cols = (
        when(is_resolved, col(name)).alias(name)
        for name in ("student_id", "section_id")
    )
    return validated.select("request_id", "outcome", *key_cols)
