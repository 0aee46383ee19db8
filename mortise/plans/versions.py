"""Publish row-level diffs between two stored versions of the restaurant and campus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mortise.operators.diff import diff_rows
from mortise.operators.joins import union_all
from mortise.plans.replay.office_log import LOADED_FOLDER, replay_office_log
from mortise.plans.replay.office_steps import TABLES
from mortise.schemas.restaurant import ORDER_ITEMS
from mortise.schemas.tables import Table
from mortise.sources.source import Source, open_folders

# ``sent_at`` is delivery metadata from the point of sale, not part of the order line itself.
_DIFF_EXCLUDED_COLUMNS = {(ORDER_ITEMS, "sent_at")}


def diff_table(old_source: Source, new_source: Source, table: Table) -> DataFrame:
    """Compare one table across two sources using :func:`~mortise.operators.diff.diff_rows`."""
    compared_columns = [
        name for name in table.names[1:] if (table, name) not in _DIFF_EXCLUDED_COLUMNS
    ]
    return diff_rows(
        old_source.rows(table), new_source.rows(table), table.key, compared_columns
    )


def diff_database_versions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    new_dir: str | None = None,
) -> DataFrame:
    """Publish the net row changes between two versions of the twelve tables.

    With ``new_dir``, compares the tables in ``input_dir`` to those in ``new_dir``. Otherwise,
    compares the loaded input to the result of replaying the office log. Rows match by id only, so
    a key change appears as a delete and an insert, and a reverted change does not appear. An order
    line's ``sent_at`` is not compared, and tables missing from both versions are skipped.

    Writes ``changes/<table>`` with ``before`` and ``after`` row images, which ``apply_diff`` can
    use to sync a replica. Columns: ``table_name, id, change`` (inserted, deleted or updated) and,
    for updated rows, ``changed_columns``.
    """
    old_source, store = open_folders(spark, input_dir, output_dir)
    if new_dir is None:
        new_dir = store.folder("replayed").root
        replay_office_log(spark, input_dir, new_dir)
        old_source = Source(spark, f"{new_dir}/{LOADED_FOLDER}")
    new_source = Source(spark, new_dir)
    tables = [
        table for table in TABLES if old_source.has(table) or new_source.has(table)
    ]
    written = store.write_all(
        {f"changes/{t.name}": diff_table(old_source, new_source, t) for t in tables}
    )
    return union_all(
        changes.select(
            lit(table.name).alias("table_name"), "id", "change", "changed_columns"
        )
        for table, changes in zip(tables, written.values())
    )
