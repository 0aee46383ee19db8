"""Streaming sink tables with idempotent micro-batch writes.

Each batch reads a snapshot of the table from *before* that batch and writes under its own batch id.
A batch replayed after a restart therefore sees the same rows and replaces its earlier write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from mortise.operators.joins import filter_by_key_ranges
from mortise.operators.merge import upsert
from mortise.operators.ordering import top_k_per_group
from mortise.sources.store import Store
from mortise.streaming.runner import empty_like

BATCHES_PER_GROUP = 64


class BatchTable:
    """A merge-on-read table made up of a base snapshot and subsequent micro-batches.

    Batches are upserted by ``key`` if one is given, and appended otherwise. Write cost scales with
    the batch size, not the table size. Each group of ``BATCHES_PER_GROUP`` batches is compacted
    once into fewer files, keeping the latest row per key.

    ``along`` names a clustering column whose values tend to be close within a batch, such as a
    timestamp or a generated id. It is only used for file skipping and does not affect results.
    """

    def __init__(
        self, store: Store, name: str, key: Sequence[str] = (), along: str | None = None
    ):
        self.store = store
        self.name = name
        self.key = key
        self.along = along

    def create(self, df: DataFrame) -> "BatchTable":
        """Initialize the table from ``df`` unless it exists. A stream provides only its schema."""
        if not self.store.has(f"{self.name}/start"):
            self.store.write(
                f"{self.name}/start", empty_like(df) if df.isStreaming else df
            )
        return self

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, replacing any earlier write with the same id, and read it back."""
        group_id, offset = divmod(batch_id, BATCHES_PER_GROUP)
        if group_id > 0 and offset == 0:
            self._compact(group_id - 1)
        batch_df = df.withColumn("_batch", lit(batch_id).cast("bigint"))
        return self.store.write(self._batch(group_id, batch_id), batch_df).drop(
            "_batch"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot from ``before`` a given uncompacted batch."""
        base_df = self.store.read(f"{self.name}/start")
        compacted_paths = self.store.locations(f"{self.name}/compacted-*")
        paths = compacted_paths | self.store.locations(
            self._batch(len(compacted_paths), "*")
        )
        if not paths:
            return base_df
        changes_df = self.store.spark.read.parquet(*paths.values())
        if before is not None:
            changes_df = changes_df.filter(col("_batch") < before)
        if self.key and (compacted_paths or len(paths) > 1):
            changes_df = self._newest(changes_df)
        changes_df = changes_df.select(*base_df.columns)
        return (
            upsert(base_df, changes_df, self.key)
            if self.key
            else base_df.unionByName(changes_df)
        )

    def read_near(
        self, batch_df: DataFrame, batch_id: int, margin: int = 0
    ) -> DataFrame:
        """Return a superset of the earlier rows within ``margin`` of a batch row on ``along``."""
        return filter_by_key_ranges(
            self.read(before=batch_id), self.along, batch_df, margin
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_k_per_group(df, 1, self.key, [desc("_batch")], "_newest").drop(
            "_newest"
        )

    def _batch(self, group_id: int, batch_id: int | str) -> str:
        return f"{self.name}/group-{group_id}/batch-{batch_id}"

    def _compact(self, group_id: int) -> None:
        batch_paths = self.store.locations(self._batch(group_id, "*"))
        df = self.store.spark.read.parquet(*batch_paths.values())
        if self.key:
            df, sort_columns = self._newest(df), self.key
        else:
            # Also sort by the first column to split a skewed ``along`` value across several files.
            sort_columns = [*filter(None, [self.along]), df.columns[0]]
        self.store.write_clustered(
            f"{self.name}/compacted-{group_id}", df, sort_columns
        )
