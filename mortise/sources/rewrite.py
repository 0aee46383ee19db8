"""Copy-on-write updates for input tables of any layout, rewriting only the affected files.

A scan of just the key columns identifies the files with affected rows. Only those are fully read,
joined and rewritten; the new table version references all other files in place.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr

from mortise.operators.joins import flag_matches
from mortise.schemas.tables import Table
from mortise.sources.ranges import FILE_COLUMN
from mortise.sources.source import Source
from mortise.sources.store import Store

# A column name and the distinct values of that column that identify affected rows.
AffectedKeys = tuple[str, DataFrame]


@dataclass(frozen=True)
class Rewrite:
    """A table split into deduplicated ``rows`` to rewrite and unchanged ``kept`` files."""

    table: Table
    rows: DataFrame
    kept: Sequence[str] = ()

    @classmethod
    def of(
        cls, source: Source, table: Table, affected_keys: Iterable[AffectedKeys]
    ) -> "Rewrite":
        """Split a table so that ``rows`` includes every row matching any of ``affected_keys``.

        Duplicate feed rows count as affected, so the first rewrite deduplicates the table and later
        ones can skip that check. The whole table is rewritten if it has a single file, or if its
        files cannot be read individually because a column is encoded in the partition paths.
        """
        raw_df = source.delivered(table)
        affected_keys = list(affected_keys)
        if not _supports_partial_rewrite(table, raw_df.inputFiles()):
            return cls(table, source.rows(table))
        may_have_duplicates = source.may_have_copies(table)
        if may_have_duplicates:
            duplicate_keys = raw_df.groupBy(table.key).count().filter("count > 1")
            affected_keys.append((table.key, duplicate_keys.select(table.key)))
        affected_files, unchanged_files = _split_affected_files(raw_df, affected_keys)
        df = source.spark.read.schema(table.ddl).parquet(*affected_files)
        return cls(table, df.distinct() if may_have_duplicates else df, unchanged_files)

    def write(self, store: Store, updated_df: DataFrame) -> None:
        """Write a new version from the ``kept`` files and ``updated_df``, which replaces ``rows``."""
        store.append(self.table.name, updated_df.select(*self.table.names), self.kept)
        store.mark_without_copies(self.table.name)


def _supports_partial_rewrite(table: Table, paths: Sequence[str]) -> bool:
    partition_matches = (f"/{name}=" in path for path in paths for name in table.names)
    return len(paths) > 1 and not any(partition_matches)


def _split_affected_files(
    scan_df: DataFrame, affected_keys: Sequence[AffectedKeys]
) -> tuple[list[str], list[str]]:
    """Return the affected and unaffected file paths. Collects one row per file to the driver."""
    columns = dict.fromkeys(column for column, _ in affected_keys)
    df = scan_df.selectExpr(
        *columns, f"_metadata.file_path AS {FILE_COLUMN}", "false AS _touched"
    )
    for column, keys in affected_keys:
        df = flag_matches(df, column, keys, "_matches")
        df = df.withColumn("_touched", expr("_touched OR _matches")).drop("_matches")
    file_flags = sorted(df.groupBy(FILE_COLUMN).agg(bool_or("_touched")).collect())
    return (
        [unquote(path) for path, is_affected in file_flags if is_affected],
        [unquote(path) for path, is_affected in file_flags if not is_affected],
    )
