"""Copy-on-write updates for clustered tables, rewriting only the files with affected rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mortise.operators.joins import union_all
from mortise.sources.ranges import (
    FILE_COLUMN,
    RangedTable,
    compute_file_ranges,
    list_file_paths,
)
from mortise.sources.store import Store


@dataclass(frozen=True)
class PatchedTable:
    """A copy-on-write table with named snapshots that share unchanged data files.

    Each file holds one value of the partition column ``divided_by`` and one range of the
    clustering ``keys``, the last of which must be unique. Rows can be looked up by any of these
    columns. A snapshot is committed by writing its table of file ranges, so creating one is
    atomic and idempotent.
    """

    store: Store
    name: str
    schema: StructType
    divided_by: str
    keys: Sequence[str]

    def at(self, snapshot: str) -> RangedTable:
        """Open the table as of ``snapshot``."""
        return RangedTable(self.store.read(self._ranges(snapshot)), self.schema)

    def create(self, snapshot: str, df: DataFrame) -> None:
        """Create the initial snapshot from ``df`` if it does not exist."""
        if not self.store.has(self._ranges(snapshot)):
            self._write(snapshot, df)

    def patch(
        self,
        base_snapshot: str,
        snapshot: str,
        files: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Create ``snapshot``, if missing, by applying ``transform`` to the rows in ``files``."""
        if not self.store.has(self._ranges(snapshot)):
            table = self.at(base_snapshot)
            self._write(
                snapshot,
                transform(table.read(files)),
                table.ranges.join(files, FILE_COLUMN, "left_anti"),
            )

    def publish(self, snapshot: str) -> None:
        """Publish ``snapshot`` as the table's current version in the store, without copying files."""
        if not self.store.is_stamped(self.name, snapshot):
            empty_df = self.store.spark.read.schema(self.schema).parquet()
            self.store.append(
                self.name, empty_df, list_file_paths(self.at(snapshot).ranges)
            )
            self.store.stamp(self.name, snapshot)

    def _write(
        self, snapshot: str, df: DataFrame, *unchanged_ranges: DataFrame
    ) -> None:
        df = df.select(*self.schema.names, col(self.divided_by).alias("part"))
        written_df = self.store.write_clustered(
            f"{self.name}_files", df, self.keys, ["part"]
        )
        new_ranges = compute_file_ranges(written_df, [self.divided_by, *self.keys])
        self.store.write(
            self._ranges(snapshot), union_all([new_ranges, *unchanged_ranges])
        )

    def _ranges(self, snapshot: str) -> str:
        return f"{self.name}_ranges/{snapshot}"
