"""Section and enrollment lookups, served from tables partitioned or clustered by the lookup key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from mortise.operators.joins import flag_matches, filter_by_keys
from mortise.operators.ordering import with_row_number
from mortise.plans.campus.reports import REPORT_TERM
from mortise.plans.layouts import ensure_clustered_table, lookup_in_sorted_copy
from mortise.schemas.campus import ENROLLMENTS, SECTIONS, STUDENTS, TERMS
from mortise.schemas.tables import Table
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store


def term_sections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    term: str = REPORT_TERM,
    course_id: int | None = None,
) -> DataFrame:
    """List the sections offered in a term, optionally filtered to one course.

    Writes ``sections`` partitioned by term and sorted by course, then queries it. Sections with
    unknown terms share one partition, so orphaned ids cannot inflate the partition count. Columns:
    ``id, course_id, section_code, instructor_id, capacity, schedule, room, position``, numbered per
    course by section code.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    sections = flag_matches(
        source.rows(SECTIONS), "term_id", source.keys(TERMS), "known"
    )
    sections = sections.selectExpr(*SECTIONS.names, "IF(known, term_id, NULL) AS term")
    sort_keys = ["course_id", "id"]
    clustered = ensure_clustered_table(
        source,
        store,
        SECTIONS.name,
        [SECTIONS, TERMS],
        lambda: sections,
        sort_keys,
        ["term"],
    )

    # If every section has an unknown term, Spark cannot infer the partition column's type.
    clustered = clustered.withColumn("term", col("term").cast("bigint"))
    term_ids = source.rows(TERMS).filter(col("name") == term).select("id")
    offered = (
        filter_by_keys(clustered, "term", term_ids)
        .select(*SECTIONS.names)
        .drop("term_id")
    )
    if course_id is not None:
        offered = offered.filter(col("course_id") == course_id)
    return with_row_number(
        offered, ["course_id"], [asc_nulls_last("section_code"), "id"]
    )


def _lookup_enrollments(
    source: Source, store: Store, parent: Table, key: str, other_key: str
) -> DataFrame:
    sort_keys = [asc_nulls_last("enrolled_on"), "id"]
    requested_keys = source.requested_keys(parent, "FIND")
    matches = lookup_in_sorted_copy(
        source, store, ENROLLMENTS, [key, *sort_keys], requested_keys
    )
    return with_row_number(
        matches.select("id", key, other_key, "enrolled_on", "grade"), [key], sort_keys
    )


def student_enrollments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up all enrollments of the requested students.

    Writes ``enrollments`` clustered by student, then queries it. Columns: ``id, student_id,
    section_id, enrolled_on, grade, position``, numbered per student by enrollment date.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    return _lookup_enrollments(source, store, STUDENTS, "student_id", "section_id")


def section_enrollments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up all enrollments in the requested sections, regardless of section size.

    Writes ``enrollments`` clustered by section, then queries it. Columns: ``id, section_id,
    student_id, enrolled_on, grade, position``, numbered per section by enrollment date.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    return _lookup_enrollments(source, store, SECTIONS, "section_id", "student_id")
