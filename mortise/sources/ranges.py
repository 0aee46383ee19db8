"""File-level data skipping for clustered tables, for any number of lookup keys.

Predicate pushdown can pass only a few keys to the Parquet reader. Instead, per-file min/max
statistics are stored in a small separate table, and keys are matched against it to prune files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import StructType

from mortise.operators.joins import lookup, union_all
from mortise.operators.ordering import running_min
from mortise.sources.scratch import materialize
from mortise.sources.store import Store

FILE_COLUMN = "_file"


def compute_file_ranges(scan_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's ``FILE_COLUMN`` and ``(low, high)`` range per column. Nulls sort first."""
    range_exprs = (
        f"struct(IF(count({c}) = count(*), min({c}), NULL) AS low, max({c}) AS high) AS {c}"
        for c in columns
    )
    return scan_df.groupBy(col("_metadata.file_path").alias(FILE_COLUMN)).agg(
        *map(expr, range_exprs)
    )


def list_file_paths(files: DataFrame) -> list[str]:
    """List the distinct paths in ``FILE_COLUMN``, URL-decoded to match Spark's own file listing."""
    return sorted(
        unquote(path) for (path,) in files.select(FILE_COLUMN).distinct().collect()
    )


@dataclass(frozen=True)
class RangedTable:
    """A table backed by the files in ``ranges``, as returned by :func:`compute_file_ranges`."""

    ranges: DataFrame
    schema: StructType

    @classmethod
    def of(cls, store: Store, name: str, columns: Sequence[str]) -> "RangedTable":
        """Open a stored table. All its columns must be in the data files, not in partition paths.

        File ranges are computed once per table version and stored alongside the table.
        """
        table_df = store.read(name)
        ranges_name = f"{name}_ranges/{'-'.join(columns)}"
        version = store.location(name).rpartition("/")[2]
        if not store.is_stamped(ranges_name, version):
            store.write(ranges_name, compute_file_ranges(table_df, columns))
            store.stamp(ranges_name, version)
        return cls(store.read(ranges_name), table_df.schema)

    def files_for(self, column: str, keys: DataFrame) -> DataFrame:
        """Return the files whose range contains any of ``keys`` (a single column), including null.

        Keys and file ranges are sorted together to find the smallest key at or above each file's
        lower bound. This avoids comparing every key with every file, even when ranges overlap.
        """
        keys_and_ranges = union_all(
            [
                keys.toDF("low")
                .distinct()
                .selectExpr("low", "struct(low AS value) AS key"),
                self.ranges.select(FILE_COLUMN, f"{column}.*"),
            ]
        )
        with_next_key = running_min(
            keys_and_ranges, "key", col("key"), [], [desc("low"), FILE_COLUMN]
        )
        return with_next_key.filter(
            f"{FILE_COLUMN} IS NOT NULL AND key <= struct(high AS value)"
        ).select(FILE_COLUMN)

    def read(self, files: DataFrame) -> DataFrame:
        """Read only the given files, adding each row's source path as ``FILE_COLUMN``."""
        df = self.ranges.sparkSession.read.schema(self.schema).parquet(
            *list_file_paths(files)
        )
        return df.withColumn(FILE_COLUMN, col("_metadata.file_path"))

    def rows_for(self, column: str, keys: DataFrame) -> DataFrame:
        """Return the rows whose ``column`` value is in ``keys``, including ``FILE_COLUMN``."""
        keys = materialize(keys.toDF(column).dropna().distinct())
        matched_df = lookup(
            self.read(self.files_for(column, keys)), keys, column, "left_semi"
        )
        return matched_df.select(*self.schema.names, FILE_COLUMN)
