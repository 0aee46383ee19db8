"""Grade point averages and transcripts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    lit,
    map_from_arrays,
    min_by,
    trim,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from mortise.operators.joins import lookup
from mortise.operators.ordering import running_sum
from mortise.plans.campus.reports import ENROLLMENT_KEY, join_sections_to_courses
from mortise.schemas.campus import COURSES, ENROLLMENTS, SECTIONS, STUDENTS, TERMS
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders

# Mapping of letter grades to grade points.
GRADE_POINTS = (
    "A+=4 A=4 A-=3.7 B+=3.3 B=3 B-=2.7 C+=2.3 C=2 C-=1.7 D+=1.3 D=1 D-=0.7 F=0"
)

# Points are scaled to integer hundredths, so that all sums are exact.
_SCALE = 100
_STUDENT_TERM_KEY = ["student_id", "term_id"]


def _grade_to_points(grade_points: str) -> Column:
    pairs = [entry.upper().split("=") for entry in grade_points.split()]
    grades, points = zip(
        *((grade, round(float(value) * _SCALE)) for grade, value in pairs)
    )
    return map_from_arrays(lit(list(grades)), lit(list(points)))[upper(trim("grade"))]


def _read_courses_taken(source: Source) -> DataFrame:
    terms = source.rows(TERMS).selectExpr("id AS term_id", "name AS term", "start_date")
    sections = join_sections_to_courses(
        source.rows(SECTIONS, "course_id", "term_id"), source.rows(COURSES)
    )
    enrollments = (
        source.delivered(ENROLLMENTS)
        .groupBy(*ENROLLMENT_KEY)
        .agg(min_by("grade", "id").alias("grade"))
    )
    courses_taken = lookup(
        enrollments, lookup(sections, terms, "term_id"), "section_id"
    )
    return lookup(
        courses_taken, source.keys(STUDENTS, "student_id"), "student_id", "left_semi"
    )


def _with_term_rank(gpas: DataFrame) -> DataFrame:
    """Add ``term_rank``. Students with equal GPAs are aggregated before sorting and share a rank."""
    # The first 32 fractional digits are enough to distinguish any two unequal GPAs.
    scaled_points = "CAST(points AS decimal(19)) * 100000000000000"
    remainder_scale = "1000000000000000000"
    hours = "nullif(graded_hours, 0)"
    digits = f"{scaled_points} div {hours} AS high, {scaled_points} % {hours} * {remainder_scale} div {hours} AS low"
    exact_gpas = gpas.withColumn(
        "digits", expr(f"IF(graded_hours > 0, struct({digits}), NULL)")
    )
    gpa_counts = materialize(
        exact_gpas.dropna(subset="digits").groupBy("term_id", "digits").count()
    )
    cumulative_counts = running_sum(
        gpa_counts, "reached", col("count"), ["term_id"], [desc("digits")]
    )
    ranks = cumulative_counts.selectExpr(
        "term_id", "digits", "reached - count + 1 AS term_rank"
    )
    return lookup(exact_gpas, ranks, ["term_id", "digits"], "left")


def publish_transcripts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    grade_points: str = GRADE_POINTS,
) -> DataFrame:
    """Build every student's transcript, with term GPA, cumulative GPA and term rank.

    A course is graded if its trimmed, case-insensitive grade is in ``grade_points`` and its credit
    hours are positive; GPAs are weighted by these hours. All retakes count, but duplicate
    enrollments in a section are reduced to the first. Writes ``transcripts``, one row per course,
    clustered by student and sorted by term. Columns: ``student_id, term_id, graded_hours, term_gpa,
    total_gpa, term_rank``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    courses_taken = materialize(_read_courses_taken(source))
    points = _grade_to_points(grade_points)
    hours = when(points.isNotNull() & (col("credit_hours") > 0), col("credit_hours"))
    term_totals = courses_taken.groupBy(*_STUDENT_TERM_KEY, "start_date").agg(
        zeroifnull(F.sum(hours)).alias("graded_hours"),
        F.sum(hours.cast("bigint") * points).alias("points"),
    )
    # After aggregation a student has at most one row per term, so window partitions stay small.
    student_window = Window.partitionBy("student_id").orderBy(
        asc_nulls_last("start_date"), "term_id"
    )
    cumulative_points, cumulative_hours = (
        F.sum(name).over(student_window) for name in ("points", "graded_hours")
    )
    gpas = term_totals.withColumns(
        {
            "term_gpa": try_divide("points", col("graded_hours") * _SCALE),
            "total_gpa": try_divide(cumulative_points, cumulative_hours * _SCALE),
        }
    )
    metric_columns = ("graded_hours", "term_gpa", "total_gpa", "term_rank")
    summary = materialize(
        _with_term_rank(materialize(gpas)).select(*_STUDENT_TERM_KEY, *metric_columns)
    )

    course_columns = (
        "term",
        "start_date",
        "section_id",
        "code",
        "title",
        "credit_hours",
        "grade",
    )
    transcripts = lookup(
        courses_taken.select(*_STUDENT_TERM_KEY, *course_columns),
        summary,
        _STUDENT_TERM_KEY,
    )
    sort_keys = [
        "student_id",
        asc_nulls_last("start_date"),
        "term_id",
        "code",
        "section_id",
    ]
    store.write_clustered("transcripts", transcripts, sort_keys)
    return summary
