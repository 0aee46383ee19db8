"""Incrementally update students' credit hours during registration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from mortise.operators.joins import lookup, filter_by_key_ranges
from mortise.plans.campus.reports import ENROLLMENT_KEY, join_sections_to_courses
from mortise.schemas.campus import COURSES, ENROLLMENTS, SECTIONS, STUDENTS
from mortise.sources.source import open_folders
from mortise.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    transform_batches,
)
from mortise.streaming.tables import BatchTable


def stream_term_credits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate streaming enrollments into section counts and credit hours per student and term.

    Enrollments are deduplicated by student and section, regardless of enrollment id. Each batch is
    first joined to the sections it references. Deduplication keys and totals are kept in Spark's
    state store, distributed by student, and each batch upserts its updated totals into
    ``term_credits``. Columns: ``student_id, term_id, n_sections, credit_hours``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    sections_df = join_sections_to_courses(
        source.rows(SECTIONS).filter("term_id IS NOT NULL"), source.rows(COURSES)
    )
    sections_df = sections_df.select("section_id", "term_id", "credit_hours")

    def add_credit_hours(batch_df: DataFrame) -> DataFrame:
        return lookup(
            batch_df.distinct(),
            filter_by_key_ranges(sections_df, "section_id", batch_df),
            "section_id",
        )

    enrollments_df = source.stream(ENROLLMENTS, files_per_batch).select(*ENROLLMENT_KEY)
    credits_df = (
        transform_batches(
            enrollments_df, store, "credited_seats", add_credit_hours, files_per_batch
        )
        .dropDuplicates(ENROLLMENT_KEY)
        .groupBy("student_id", "term_id")
        .agg(
            count("*").alias("n_sections"), F.sum("credit_hours").alias("credit_hours")
        )
    )
    credits_table = BatchTable(
        store, "term_credits", key=["term_id", "student_id"]
    ).create(credits_df)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        students_df = filter_by_key_ranges(
            source.keys(STUDENTS, "student_id"), "student_id", batch_df
        )
        credits_table.write(batch_df.join(students_df, "student_id"), batch_id)

    process_available_batches(
        credits_df, store, credits_table.name, upsert_batch, "update"
    )
    return credits_table.read()
