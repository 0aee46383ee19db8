"""Jobs that update, delete and rekey stored campus rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mortise.operators import admission, referential
from mortise.operators.joins import flag_matches, lookup, union_all
from mortise.operators.merge import get_latest_values, update_by_key
from mortise.plans.campus.staff import read_staff
from mortise.plans.writing import (
    read_database,
    rekey_table,
    validate_delete_requests,
    write_deletes,
    write_edits,
)
from mortise.schemas.campus import (
    COURSES,
    DEPARTMENTS,
    ENROLLMENTS,
    GRADE_POSTING,
    INSTRUCTORS,
    SECTIONS,
    STUDENTS,
)
from mortise.schemas.tables import OnDelete
from mortise.sources.rewrite import Rewrite
from mortise.sources.scratch import materialize
from mortise.sources.source import open_folders


def post_grades(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge posted grades into the enrollments, keeping the latest update for each enrollment.

    Grades are free text, and a null clears the grade. Writes ``enrollments`` and its quarantine.
    Columns, for every enrollment with an update: ``id, request_id, old_grade, new_grade``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    requests = source.requests(ENROLLMENTS.name, "UPDATE").withColumn(
        "id", col("row_id")
    )
    validated = materialize(admission.judge_payloads(requests, GRADE_POSTING))
    latest_grades = get_latest_values(admission.accepted(validated), "id", ["grade"])

    old_grades = source.delivered(ENROLLMENTS).selectExpr("id", "grade AS old_grade")
    updates = materialize(
        lookup(old_grades, latest_grades.select("id", "grade"), "id").distinct()
    )
    rewrite = Rewrite.of(source, ENROLLMENTS, [("id", updates.select("id"))])
    enrollments = update_by_key(
        rewrite.rows, updates.drop("old_grade"), "id", ["grade"]
    )
    validated = admission.reject_missing(validated, "id", updates.select("id"))
    write_edits(store, rewrite, enrollments, validated)
    return updates.selectExpr(
        "id", "grade.request_id", "old_grade", "grade.value AS new_grade"
    )


def rekey_sections_cascade(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Change section ids, and cascade the change to every enrollment that references them.

    Writes both tables, and sends requests that were not applied to the sections' quarantine.
    Columns, for every enrollment after the change: ``id, student_id, section_id, changed``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    key_map = rekey_table(source, store, SECTIONS, ENROLLMENTS).toDF(
        "section_id", "new_key"
    )
    enrollments = source.rows(ENROLLMENTS, "student_id", "section_id")
    return lookup(enrollments, key_map, "section_id", "left").selectExpr(
        "id",
        "student_id",
        "coalesce(new_key, section_id) AS section_id",
        "new_key IS NOT NULL AS changed",
    )


def delete_students_sections_cascade(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested students and sections, cascading to enrollments that reference either.

    Writes the remaining rows of all three tables. Columns, for every deleted row: ``table_name,
    row_id, cause``. The cause is ``requested``, or for an enrollment ``student``, ``section`` or
    ``both``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    db = read_database(source, STUDENTS, SECTIONS, ENROLLMENTS)
    outcomes = validate_delete_requests(source, db, STUDENTS, SECTIONS)
    deleted_keys = {
        table: referential.get_deleted_keys(df) for table, df in outcomes.items()
    }
    write_deletes(source, store, db, deleted_keys)

    enrollments = source.delivered(ENROLLMENTS).select("id", "student_id", "section_id")
    enrollments = flag_matches(
        enrollments, "student_id", deleted_keys[STUDENTS], "student"
    )
    enrollments = flag_matches(
        enrollments, "section_id", deleted_keys[SECTIONS], "section"
    )
    cause = "CASE WHEN NOT section THEN 'student' WHEN NOT student THEN 'section' ELSE 'both' END"
    deleted_rows = {
        table: keys.withColumn("cause", lit("requested"))
        for table, keys in deleted_keys.items()
    }
    deleted_rows[ENROLLMENTS] = (
        enrollments.filter("student OR section")
        .selectExpr("id", f"{cause} AS cause")
        .distinct()
    )
    return union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "id AS row_id", "cause")
        for table, df in deleted_rows.items()
    )


def delete_instructors_set_null(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested instructors, and set ``instructor_id`` to null in their sections.

    Writes the remaining ``instructors`` and all ``sections``. Columns, for every section: ``id,
    course_id, term_id, instructor_id, cleared``; ``cleared`` is true where this job set the null.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    db = {
        INSTRUCTORS: materialize(read_staff(source, INSTRUCTORS)),
        SECTIONS: source.rows(SECTIONS),
    }
    deleted_keys = referential.get_deleted_keys(
        validate_delete_requests(source, db, INSTRUCTORS)[INSTRUCTORS]
    )
    write_deletes(source, store, db, {INSTRUCTORS: deleted_keys})
    return flag_matches(
        db[SECTIONS], "instructor_id", deleted_keys, "cleared"
    ).selectExpr(
        "id",
        "course_id",
        "term_id",
        "IF(cleared, NULL, instructor_id) AS instructor_id",
        "cleared",
    )


def delete_departments_mixed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested departments, with RESTRICT for courses and SET NULL for instructors.

    A restricted delete changes nothing, including the department's instructors. Writes the
    remaining ``departments`` and all ``instructors``. Columns, for every requested id:
    ``department_id, outcome, n_courses, n_instructors, n_cleared``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    db = store.side_by_side(
        {
            DEPARTMENTS: lambda: materialize(read_staff(source, DEPARTMENTS)),
            INSTRUCTORS: lambda: materialize(read_staff(source, INSTRUCTORS)),
            COURSES: lambda: source.rows(COURSES),
        }
    )
    outcomes = validate_delete_requests(source, db, DEPARTMENTS)[DEPARTMENTS]
    deleted_keys = {DEPARTMENTS: referential.get_deleted_keys(outcomes)}
    write_deletes(source, store, db, deleted_keys)
    return referential.count_children(
        outcomes, db, DEPARTMENTS, OnDelete.SET_NULL, "n_instructors"
    ).selectExpr(
        "id AS department_id",
        "outcome",
        "n_references AS n_courses",
        "n_instructors",
        f"IF(outcome = '{referential.DELETED}', n_instructors, 0) AS n_cleared",
    )
