"""An output folder of versioned tables, each replaced atomically."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from mortise.session import Key, Result, default_settings, run_in_parallel
from mortise.sources import files
from mortise.sources.scratch import shared_folder

log = logging.getLogger(__name__)

# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
}
_APPENDS_TO_MARKER = "_appends-to"
_NO_DUPLICATES_MARKER = "_no-copies"
_VERSION_DIGITS = 6
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS


class Store:
    """Tables under ``root``, laid out as ``<name>/v000001``, ``<name>/v000002`` and so on.

    Each write creates a new version, which becomes current once Spark commits it. A failed job
    therefore never exposes a partially written table, and a rerun replaces its output instead of
    appending to it. Existing versions are never overwritten or deleted.

    ``root`` defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        root = root or f"{shared_folder(spark)}/mortise-output/{uuid.uuid4().hex}"
        self.root = files.qualify_path(spark, str(root))

    def folder(self, name: str) -> "Store":
        """Return a store rooted at the given subfolder."""
        return Store(self.spark, f"{self.root}/{name}")

    def locations(self, pattern: str) -> dict[str, str]:
        """Map each table whose name matches a glob pattern to the path of its current version."""
        markers = files.glob(
            self.spark, self.root, f"{pattern}/{_VERSION_GLOB}/_SUCCESS"
        )
        versions = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return {
            path.removeprefix(f"{self.root}/").rpartition("/")[0]: path
            for path in versions
        }

    def has(self, name: str) -> bool:
        """Return whether a committed version of the table exists."""
        return bool(self.locations(name))

    def location(self, name: str) -> str:
        """Return the path of the table's current version."""
        paths_by_name = self.locations(name)
        if not paths_by_name:
            raise FileNotFoundError(f"There is no table {name!r} in {self.root}.")
        return paths_by_name[name]

    def parts(self, name: str) -> list[str]:
        """Return a table's data paths: any base paths it appends to, then its current version."""
        path = self.location(name)
        if not files.exists(self.spark, f"{path}/{_APPENDS_TO_MARKER}"):
            return [path]
        return [
            *json.loads(files.read_bytes(self.spark, f"{path}/{_APPENDS_TO_MARKER}")),
            path,
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a Parquet table, using the schema of its latest files."""
        *base_paths, path = self.parts(name)
        df = self.spark.read.parquet(path)
        return (
            self.spark.read.schema(df.schema).parquet(*base_paths, path)
            if base_paths
            else df
        )

    def read_json(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the current version of a JSON export, failing on malformed records."""
        return (
            self.spark.read.schema(schema)
            .options(**JSON_OPTIONS)
            .json(self.location(name))
        )

    def write(
        self, name: str, rows: DataFrame, folders: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table, partitioned by the ``folders`` columns, and read it back."""
        path = self.next_version(name)
        with default_settings(rows.sparkSession, WRITE_SETTINGS):
            rows.write.options(**COMMIT_OPTIONS).partitionBy(*folders).parquet(path)
        log.info("Wrote %s", path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def append(self, name: str, rows: DataFrame, base_paths: Sequence[str]) -> None:
        """Create a table version that appends ``rows`` to the data in ``base_paths``.

        The base files are referenced rather than copied, so they must not be removed. Appending
        again replaces the previously appended rows.
        """
        path = self.next_version(name)
        files.write_bytes(
            self.spark, f"{path}/{_APPENDS_TO_MARKER}", json.dumps(base_paths).encode()
        )
        with default_settings(rows.sparkSession, WRITE_SETTINGS):
            rows.write.options(**COMMIT_OPTIONS).parquet(path, mode="append")
        log.info("Wrote %s", path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables in parallel."""
        return self.side_by_side(
            {name: partial(self.write, name, df) for name, df in tables.items()}
        )

    def side_by_side(
        self, steps: Mapping[Key, Callable[[], Result]]
    ) -> dict[Key, Result]:
        """Run independent write steps in parallel."""
        with default_settings(self.spark, WRITE_SETTINGS):
            return run_in_parallel(self.spark, steps)

    def write_clustered(
        self,
        name: str,
        rows: DataFrame,
        sort_by: Sequence[str | Column],
        folders: Sequence[str] = (),
    ) -> DataFrame:
        """Replace a table, clustering it for efficient lookups; see :func:`clustered`."""
        return self.write(name, clustered(rows, [*folders, *sort_by]), folders)

    def write_json(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a JSON Lines export, preserving nesting, nulls and microseconds; read it back."""
        path = self.next_version(name)
        rows.write.options(**COMMIT_OPTIONS, **JSON_OPTIONS).json(path)
        log.info("Wrote %s", path)
        return self.read_json(name, rows.schema)

    def write_model(self, name: str, model: MLWritable) -> str:
        """Save a new version of a fitted Spark ML model and return its path."""
        path = self.next_version(name)
        model.save(path)
        files.make_empty_file(self.spark, f"{path}/_SUCCESS")
        log.info("Wrote %s", path)
        return path

    def stamp(self, name: str, origin: str) -> None:
        """Write a lineage marker recording the ``origin`` of the table's current version."""
        files.make_empty_file(self.spark, f"{self.location(name)}/_from-{origin}")

    def is_stamped(self, name: str, origin: str) -> bool:
        """Return whether the table's current version has a lineage marker for ``origin``."""
        return self.has(name) and files.exists(
            self.spark, f"{self.location(name)}/_from-{origin}"
        )

    def mark_without_copies(self, name: str) -> None:
        """Mark the table's current version as duplicate-free, so readers can skip deduplication."""
        files.make_empty_file(
            self.spark, f"{self.location(name)}/{_NO_DUPLICATES_MARKER}"
        )

    def versions_without_copies(self, name: str) -> list[str]:
        """Return the paths of the table's versions that are marked as duplicate-free."""
        markers = files.glob(
            self.spark, self.root, f"{name}/{_VERSION_GLOB}/{_NO_DUPLICATES_MARKER}"
        )
        return [marker.removesuffix(f"/{_NO_DUPLICATES_MARKER}") for marker in markers]

    def next_version(self, name: str) -> str:
        """Return the path for the table's next version, which becomes current once committed."""
        table_dir = f"{self.root}/{name}"
        versions = files.glob(self.spark, table_dir, _VERSION_GLOB)
        last_version = int(versions[-1][-_VERSION_DIGITS:]) if versions else 0
        return f"{table_dir}/v{last_version + 1:0{_VERSION_DIGITS}d}"


def clustered(rows: DataFrame, sort_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort rows so that each output file covers a narrow range of ``sort_by``.

    Parquet statistics then enable data skipping for filters on the leading columns, much like a
    database index. End ``sort_by`` with a unique column so that a skewed leading value can be split
    across multiple files.
    """
    return rows.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
