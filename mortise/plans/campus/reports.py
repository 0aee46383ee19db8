"""Schedule, roster and credit hour reports.

Enrollments are deduplicated by student and section. Terms and students are selected by exact
name and student number, and all matches are included. Strings sort by code point.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    zeroifnull,
)

from mortise.operators.joins import lookup, filter_by_keys
from mortise.operators.ordering import with_row_number
from mortise.operators.referential import Database
from mortise.schemas.campus import COURSES, ENROLLMENTS, SECTIONS, STUDENTS, TERMS
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders

REPORT_TERM = "2025 Fall"
REPORT_STUDENT_NO = "SN000000001"
REPORT_SECTION_ID = 1

ENROLLMENT_KEY = ["student_id", "section_id"]


def read_campus(source: Source) -> Database:
    """Read the report tables, keeping duplicates since the reports deduplicate enrollments."""
    tables = (ENROLLMENTS, STUDENTS, SECTIONS, COURSES, TERMS)
    return {table: source.delivered(table) for table in tables}


def join_sections_to_courses(sections: DataFrame, courses: DataFrame) -> DataFrame:
    """Join each section, keyed as ``section_id``, to its course."""
    return lookup(
        sections.withColumnRenamed("id", "section_id"),
        courses.withColumnRenamed("id", "course_id"),
        "course_id",
    )


def _get_term_sections(db: Database, term: str | None) -> DataFrame:
    terms = db[TERMS].selectExpr("id AS term_id", "name AS term", "start_date")
    if term is not None:
        terms = terms.filter(col("term") == term)
    return join_sections_to_courses(lookup(db[SECTIONS], terms, "term_id"), db[COURSES])


def _select_students(db: Database) -> DataFrame:
    return db[STUDENTS].selectExpr("id AS student_id", "student_no", "full_name")


def _get_distinct_enrollments(
    db: Database, sections: DataFrame, *columns: str
) -> DataFrame:
    """Return the distinct enrollments in ``sections``, with the given section ``columns``.

    Joining first means that only these sections' enrollments are shuffled for deduplication.
    """
    enrollments = lookup(
        db[ENROLLMENTS].select(*ENROLLMENT_KEY), sections, "section_id"
    )
    return enrollments.select(*ENROLLMENT_KEY, *columns).distinct()


def schedule(db: Database, student_no: str, term: str) -> DataFrame:
    """Compute :func:`student_schedule` on the given tables."""
    student = (
        _select_students(db).filter(col("student_no") == student_no).drop("student_no")
    )
    # Resolve the student's id first, so the filter is pushed down to the scan and no other
    # enrollments are shuffled.
    enrollments = filter_by_keys(
        db[ENROLLMENTS].select(*ENROLLMENT_KEY),
        "student_id",
        student.select("student_id"),
    )
    enrollments = lookup(enrollments.distinct(), student, "student_id")
    return (
        lookup(enrollments, _get_term_sections(db, term), "section_id")
        .select(
            *ENROLLMENT_KEY,
            "full_name",
            "term",
            "code",
            "title",
            "section_code",
            "schedule",
            "room",
        )
        .orderBy(asc_nulls_last("code"), *ENROLLMENT_KEY)
    )


def build_roster(db: Database, section_id: int) -> DataFrame:
    """Compute :func:`section_roster` on the given tables."""
    section = join_sections_to_courses(
        db[SECTIONS].filter(col("id") == section_id), db[COURSES]
    )
    enrollments = (
        db[ENROLLMENTS]
        .filter(col("section_id") == section_id)
        .select(*ENROLLMENT_KEY)
        .distinct()
    )
    return (
        lookup(
            enrollments.join(_select_students(db), "student_id"), section, "section_id"
        )
        .select(
            "student_id", "code", "title", "section_code", "student_no", "full_name"
        )
        .orderBy(asc_nulls_last("full_name"), "student_id")
    )


def term_credits(db: Database, term: str) -> DataFrame:
    """Compute :func:`credits_per_student` on the given tables."""
    total_hours = F.sum("credit_hours").alias("credit_hours")
    return (
        _get_distinct_enrollments(db, _get_term_sections(db, term), "credit_hours")
        .groupBy("student_id")
        .agg(total_hours)
        .join(_select_students(db), "student_id")
        .groupBy("student_no", "full_name")
        .agg(total_hours)
        .orderBy(desc_nulls_last("credit_hours"), "student_no", "full_name")
    )


def student_schedule(
    spark: SparkSession,
    input_dir: str,
    *,
    student_no: str = REPORT_STUDENT_NO,
    term: str = REPORT_TERM,
) -> DataFrame:
    """List one student's sections in one term, sorted by course code.

    Columns: ``student_id, section_id, full_name, term, code, title, section_code, schedule, room``.
    """
    return schedule(read_campus(Source(spark, input_dir)), student_no, term)


def section_roster(
    spark: SparkSession, input_dir: str, *, section_id: int = REPORT_SECTION_ID
) -> DataFrame:
    """List the students in one section, sorted by name.

    Columns: ``student_id, code, title, section_code, student_no, full_name``.
    """
    return build_roster(read_campus(Source(spark, input_dir)), section_id)


def credits_per_student(
    spark: SparkSession, input_dir: str, *, term: str = REPORT_TERM
) -> DataFrame:
    """Sum each student's credit hours in one term, sorted in descending order.

    Two sections of the same course both count. Records with the same student number and name are
    aggregated as one student. Columns: ``student_no, full_name, credit_hours``.
    """
    return term_credits(read_campus(Source(spark, input_dir)), term)


def student_credit_progress(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each student's credit hours per term attended, with a running total.

    Terms are ordered by start date. Columns: ``student_id, term_id, term, term_hours,
    total_hours``.
    """
    db = read_campus(Source(spark, input_dir))
    terms = db[TERMS].selectExpr("id AS term_id", "name AS term", "start_date")
    term_hours = (
        _get_distinct_enrollments(
            db, _get_term_sections(db, term=None), "term_id", "credit_hours"
        )
        .groupBy("student_id", "term_id")
        .agg(zeroifnull(F.sum("credit_hours")).alias("term_hours"))
    )
    # After aggregation a student has at most one row per term, so window partitions stay small.
    student_window = Window.partitionBy("student_id").orderBy(
        asc_nulls_last("start_date"), "term_id"
    )
    return (
        lookup(term_hours, terms, "term_id")
        .join(_select_students(db), "student_id", "left_semi")
        .withColumn("total_hours", F.sum("term_hours").over(student_window))
        .select("student_id", "term_id", "term", "term_hours", "total_hours")
    )


def section_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each section's student count with its capacity, which no constraint enforces.

    Columns: ``section_id, term_id, capacity, n_students, fill_rate, n_over``. The last two are
    null if the capacity is not a positive number.
    """
    source = Source(spark, input_dir)
    enrollments = (
        source.delivered(ENROLLMENTS).select(*ENROLLMENT_KEY).dropna().distinct()
    )
    counts = enrollments.groupBy("section_id").agg(count("*").alias("n_students"))
    sections = source.rows(SECTIONS).selectExpr(
        "id AS section_id", "term_id", "capacity"
    )
    return (
        sections.join(counts, "section_id", "left")
        .fillna(0, "n_students")
        .selectExpr(
            "*",
            "IF(capacity > 0, n_students / capacity, NULL) AS fill_rate",
            "IF(capacity > 0, greatest(n_students - capacity, 0), NULL) AS n_over",
        )
    )


def publish_term_rosters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    term: str = REPORT_TERM,
) -> DataFrame:
    """Build the roster of every section and the schedule of every student for one term.

    Writes ``rosters`` clustered by section and ``schedules`` clustered by student. Columns, one
    row per enrollment: ``section_id, student_id, code, section_code, student_no, full_name,
    roster_position`` (by name) and ``schedule_position`` (by course code).
    """
    source, store = open_folders(spark, input_dir, output_dir)
    db = read_campus(source)
    detail_columns = ["section_code", "title", "schedule", "room"]
    sections = materialize(
        _get_term_sections(db, term).select("section_id", "code", *detail_columns)
    )

    # Assign row numbers while the rows are narrow; join the sections' long text columns afterwards.
    enrollments = lookup(
        _get_distinct_enrollments(db, sections, "code"),
        _select_students(db),
        "student_id",
    )
    by_code = [asc_nulls_last("code"), "section_id"]
    by_name = [asc_nulls_last("full_name"), "student_id"]
    enrollments = with_row_number(
        enrollments, ["student_id"], by_code, "schedule_position"
    )
    enrollments = with_row_number(
        enrollments, ["section_id"], by_name, "roster_position"
    )
    enrollments = lookup(materialize(enrollments), sections.drop("code"), "section_id")

    common_columns = [
        "section_id",
        "student_id",
        "code",
        "section_code",
        "student_no",
        "full_name",
    ]
    rosters = enrollments.select(*common_columns, "title", "roster_position")
    schedules = enrollments.select(
        *common_columns, "title", "schedule", "room", "schedule_position"
    )
    layouts = {
        "rosters": (rosters, ["section_id", "roster_position"]),
        "schedules": (schedules, ["student_id", "schedule_position"]),
    }
    store.side_by_side(
        {
            name: partial(store.write_clustered, name, *layout)
            for name, layout in layouts.items()
        }
    )
    return enrollments.select(*common_columns, "roster_position", "schedule_position")
