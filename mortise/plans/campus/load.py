"""Build the campus database from raw rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mortise.operators.admission import refuse_duplicates
from mortise.plans.campus import reports
from mortise.plans.campus.staff import validate_staff_inserts
from mortise.plans.loading import DatabaseLoad
from mortise.schemas.campus import (
    CAMPUS_TABLES,
    COURSES,
    DEPARTMENTS,
    ENROLLMENTS,
    INSTRUCTORS,
    SECTIONS,
    STUDENTS,
    TERMS,
)
from mortise.schemas.tables import Table
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store

# Dependency order: the tables in each stage reference only tables from earlier stages.
_LOAD_STAGES = (
    (DEPARTMENTS, STUDENTS, TERMS),
    (INSTRUCTORS, COURSES),
    (SECTIONS,),
    (ENROLLMENTS,),
)


def _load_table(load: DatabaseLoad, table: Table) -> None:
    if table.landed:
        load.load(table)
    elif not load.resume(table):
        # Unlike rows of a landed table, requests can share an id, so check the primary key too.
        validated = load.screen(table, validate_staff_inserts(load.source, table))
        load.write(
            table,
            refuse_duplicates(validated, [(table.key,), *table.unique], "request_id"),
        )


def load_campus(source: Source, store: Store) -> DatabaseLoad:
    """Write the seven tables and their quarantines, parent tables first."""
    load = DatabaseLoad(source, store, "campus", CAMPUS_TABLES)
    for stage in _LOAD_STAGES:
        store.side_by_side(
            {table: partial(_load_table, load, table) for table in stage}
        )
    return load


def campus_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    student_no: str = reports.REPORT_STUDENT_NO,
    section_id: int = reports.REPORT_SECTION_ID,
    term: str = reports.REPORT_TERM,
) -> DataFrame:
    """Build the campus database from raw rows, enforcing all of its constraints.

    A row is ``loaded`` unless it is ``invalid`` (it fails row-level validation), an ``orphan`` (its
    parent was not loaded), or a ``duplicate`` of an earlier row on a unique key.

    Writes the seven tables, registered in the catalog, a quarantine for each, and under
    ``reports/`` one student's schedule, one section's roster and the term's credit hours. Columns:
    ``table_name, outcome, n_rows``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    load = load_campus(source, store)
    counts = load.finish()
    store.write_all(
        {
            "reports/student_schedule": reports.schedule(load.loaded, student_no, term),
            "reports/section_roster": reports.build_roster(load.loaded, section_id),
            "reports/credits_per_student": reports.term_credits(load.loaded, term),
        }
    )
    return counts
