"""Read tables from an input folder using their declared schemas."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mortise.operators.joins import lookup, union_all
from mortise.schemas.requests import APP_REQUESTS
from mortise.schemas.tables import Table
from mortise.sources import files
from mortise.sources.store import Store

_ROW_GROUP_BYTES = 128 * 2**20


class _Scan(NamedTuple):
    rows: DataFrame
    may_have_copies: bool


class Source:
    """A folder with one ``<table>.parquet`` file or folder per table.

    A batch job's output folder is also a valid source for the tables that the job wrote, so reports
    can run on a loaded database.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._scans: dict[Table, _Scan] = {}

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the folder, as raw input or as job output."""
        raw_exists = files.exists(self.spark, f"{self.folder}/{table.name}.parquet")
        return raw_exists or Store(self.spark, self.folder).has(table.name)

    def locations(self, table: Table) -> list[str]:
        """Return the table's data paths; a table that was appended to has several."""
        raw_path = f"{self.folder}/{table.name}.parquet"
        if files.exists(self.spark, raw_path):
            return [files.qualify_path(self.spark, raw_path)]
        return Store(self.spark, self.folder).parts(table.name)

    def fingerprint(self, tables: Iterable[Table]) -> str:
        """Hash the tables' file names, sizes and timestamps without reading the files."""
        paths = [
            path for table in tables if table.landed for path in self.locations(table)
        ]
        return files.fingerprint(self.spark, paths)

    def _scan(self, table: Table) -> _Scan:
        if table not in self._scans:
            paths = self.locations(table)
            df = self.spark.read.schema(table.ddl).parquet(*paths)
            self._scans.setdefault(
                table, _Scan(df, self._may_have_copies(table, paths))
            )
        return self._scans[table]

    def _may_have_copies(self, table: Table, paths: list[str]) -> bool:
        if not table.feed:
            return False
        deduplicated_versions = Store(self.spark, self.folder).versions_without_copies(
            table.name
        )
        return paths[-1] not in deduplicated_versions

    def _once_each(self, table: Table, df: DataFrame) -> DataFrame:
        return df.distinct() if self.may_have_copies(table) else df

    def may_have_copies(self, table: Table) -> bool:
        """Return whether the table is a feed that has not been deduplicated yet."""
        return self._scan(table).may_have_copies

    def delivered(self, table: Table) -> DataFrame:
        """Read a table as delivered, including duplicate rows.

        The file listing is cached, so all steps of a job see the same snapshot as new files arrive.
        """
        return self._scan(table).rows

    def rows(self, table: Table, *columns: str) -> DataFrame:
        """Read a deduplicated table, selecting its key and ``columns`` (all columns by default).

        Pass ``columns`` for feeds, because deduplication shuffles every selected column. Partial
        aggregation removes duplicates before the shuffle, so heavily duplicated rows cause no skew.
        Tables written by a load job are already deduplicated and are not shuffled.
        """
        df = self.delivered(table)
        if columns:
            df = df.select(table.key, *columns)
        return self._once_each(table, df)

    def rows_for(
        self, table: Table, column: str, values_df: DataFrame, *columns: str
    ) -> DataFrame:
        """Like :meth:`rows`, for rows whose ``column`` is in the single-column ``values_df``.

        Filtering runs before deduplication, so a small set of values avoids a full-table shuffle.
        """
        df = self.delivered(table).select(*dict.fromkeys([table.key, column, *columns]))
        df = lookup(df, values_df.toDF(column).distinct(), column, "left_semi")
        return self._once_each(table, df)

    def keys(self, table: Table, alias: str | None = None) -> DataFrame:
        """Read the primary key column, optionally aliased to match a child table's foreign key."""
        keys_df = self.delivered(table).select(table.key).toDF(alias or table.key)
        return self._once_each(table, keys_df)

    def spread(self, table: Table, *columns: str) -> DataFrame:
        """Like :meth:`rows`, but partitioned for compute-heavy work.

        A table with less than one row group per core is repartitioned across all cores. A larger
        one already has enough input splits and is not repartitioned.
        """
        df = self.rows(table, *columns)
        num_cores = self.spark.sparkContext.defaultParallelism
        size_bytes = sum(
            files.size_in_bytes(self.spark, path) for path in self.locations(table)
        )
        if size_bytes < num_cores * _ROW_GROUP_BYTES:
            return df.repartition(num_cores, table.key)
        return df

    def requests(
        self,
        target: str | list[str],
        op: str,
        *columns: str,
        feed: Table = APP_REQUESTS,
    ) -> DataFrame:
        """Read deduplicated requests for the given targets and operation; see :meth:`rows`."""
        requests_df = select_requests(self.delivered(feed), target, op)
        if columns:
            requests_df = requests_df.select(feed.key, *columns)
        return requests_df.distinct()

    def requested_keys(self, table: Table, op: str) -> DataFrame:
        """Read the distinct keys of ``table`` referenced by requests with the given operation."""
        requests_df = select_requests(self.delivered(APP_REQUESTS), table.name, op)
        return (
            requests_df.filter("row_id IS NOT NULL")
            .select("row_id")
            .toDF(table.key)
            .distinct()
        )

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream, including duplicate rows."""
        paths = self.locations(table)
        return union_all(
            files.read_parquet_stream(self.spark, p, table.ddl, files_per_batch)
            for p in paths
        )


def select_requests(
    requests_df: DataFrame, target: str | list[str], op: str
) -> DataFrame:
    """Filter batch or streaming requests by target and operation."""
    return requests_df.filter(col("target").isin(target) & (col("op") == op))


def open_folders(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> tuple[Source, Store]:
    """Open a job's input and output. They must differ, or a rerun would read its own writes."""
    store = Store(spark, output_dir)
    if store.root == files.qualify_path(spark, str(input_dir)):
        raise ValueError("The output folder must not be the input folder.")
    return Source(spark, input_dir), store
