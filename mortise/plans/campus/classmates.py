"""Two-hop lookups from students to their sections to their classmates, in one stored table."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from mortise.operators.curves import clustered_on_curve
from mortise.operators.joins import lookup
from mortise.operators.peers import count_peers
from mortise.plans.campus.reports import ENROLLMENT_KEY
from mortise.plans.layouts import fingerprint_settings
from mortise.schemas.campus import ENROLLMENTS, SECTIONS, STUDENTS
from mortise.sources.ranges import RangedTable
from mortise.sources.scratch import materialize, staged
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store

ROWS_PER_FILE = 4_000_000

# File skipping has little effect with fewer than four files along each clustering key.
_MIN_FILES = 16


def enrollments_by_both_keys(
    source: Source, store: Store, rows_per_file: int
) -> RangedTable:
    """Return ``enrollments`` clustered by student and section, writing it if missing or stale."""
    fingerprint = fingerprint_settings(
        source.fingerprint([ENROLLMENTS]), "curve", rows_per_file
    )
    if not store.is_stamped(ENROLLMENTS.name, fingerprint):
        with staged(source.rows(ENROLLMENTS), store.spark) as df:
            n_files = max(ceil(df.count() / rows_per_file), _MIN_FILES)
            store.write(
                ENROLLMENTS.name, clustered_on_curve(df, *ENROLLMENT_KEY, "id", n_files)
            )
        store.stamp(ENROLLMENTS.name, fingerprint)
    return RangedTable.of(store, ENROLLMENTS.name, ENROLLMENT_KEY)


def student_classmates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compute exact classmate counts per requested student and term, for sections of any size.

    Enrollments are deduplicated by student and section, and sections without a term are excluded.
    Writes one copy of ``enrollments`` that supports file skipping on both keys, and uses it for
    both lookups. Columns: ``student_id, term_id, n_sections, n_classmates, n_frequent``, where
    ``n_frequent`` counts classmates who share at least two sections.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    clustered = enrollments_by_both_keys(source, store, rows_per_file)
    students = materialize(source.requested_keys(STUDENTS, "FIND"))
    section_ids = clustered.rows_for("student_id", students).select("section_id")
    sections = source.rows_for(SECTIONS, "id", section_ids, "term_id").dropna()
    sections = materialize(sections.toDF("section_id", "term_id"))
    enrollments = (
        clustered.rows_for("section_id", sections.select("section_id"))
        .select(*ENROLLMENT_KEY)
        .distinct()
    )
    enrollments = lookup(enrollments, sections, "section_id").select(
        "student_id", "term_id", "section_id"
    )
    counts = count_peers(materialize(enrollments), students)
    return counts.toDF(
        "student_id", "term_id", "n_sections", "n_classmates", "n_frequent"
    )
