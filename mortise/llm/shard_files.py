"""Write custom file formats from Spark tasks, with sorted shards, safe renames and a manifest.

Each task writes to a temporary file and renames it on success, so a lost executor never leaves a
partial file at the final path, and a retried task overwrites its file with identical bytes. A folder
is complete once Spark has committed its manifest, and readers only open files listed there.

If a folder is marked with an *origin* identifying its input, each finished shard also gets a commit
marker. A rerun with the same origin and settings resumes, shuffling only rows of unfinished shards.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mortise.llm.tasks import Batches, map_batches
from mortise.operators.joins import lookup
from mortise.operators.ordering import running_sum
from mortise.sources import files

MANIFEST_DIR = "manifest"
COMMIT_MARKERS_DIR = "receipts"

_ORIGIN_MARKER_PREFIX = "_from-"
_MIN_KEY = -(2**63)


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path or URI to a PyArrow file system and path."""
    if location.startswith(("file:", "/")):
        return LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_file_system(location)
    return fs.open_input_file(path)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing, and rename it to ``name`` only if the block succeeds."""
    fs, path = _resolve_file_system(folder)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}.open"
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=2**20)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{path}/{name}")


def create_output_folder(
    spark: SparkSession, folder: str, origin: str | None = None, *settings: object
) -> str:
    """Create an output folder and return its fully qualified path.

    Raises ``FileExistsError`` if the folder is not empty, unless it was created with the same
    ``origin`` and ``settings``.
    """
    folder = files.qualify_path(spark, str(folder))
    digest = hashlib.sha256(repr((origin, settings)).encode()).hexdigest()
    origin_marker = f"{folder}/{_ORIGIN_MARKER_PREFIX}{digest}"
    if files.glob(spark, folder, "*") and not files.exists(spark, origin_marker):
        raise FileExistsError(f"{folder} is not empty.")
    files.make_folder(spark, folder)
    if origin:
        files.make_empty_file(spark, origin_marker)
        files.make_folder(spark, f"{folder}/{COMMIT_MARKERS_DIR}")
    return folder


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder's manifest has been committed."""
    return files.exists(spark, f"{folder}/{MANIFEST_DIR}/_SUCCESS")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a committed manifest, dropping duplicate entries left by interrupted runs."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} has no committed manifest.")
    return (
        spark.read.schema(schema)
        .json(f"{folder}/{MANIFEST_DIR}", mode="FAILFAST")
        .distinct()
    )


def commit_manifest(entries: DataFrame, folder: str) -> DataFrame:
    """Write the manifest as JSON Lines, marking the folder complete, and read it back."""
    writer = entries.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.json(f"{folder}/{MANIFEST_DIR}", mode="append")
    return read_manifest(entries.sparkSession, folder, entries.schema.toDDL())


def repartition_work(work_items: DataFrame) -> DataFrame:
    """Repartition small but expensive-to-process rows that Spark would otherwise put in one task."""
    spark = work_items.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = max(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism)
    return work_items.repartition(max(1, min(work_items.count(), max_partitions)))


def compute_shard_bounds(
    rows: DataFrame, key: str, weight: Column, shard_weight: int
) -> np.ndarray:
    """Compute range boundaries on an integer key for shards of about ``shard_weight`` each.

    Returns the lower bound of every shard except the first. The bounds come from exact running
    totals rather than sampling, so they do not depend on the cluster or the input order.
    """
    grouped = rows.groupBy(coalesce(col(key), lit(_MIN_KEY)).alias("key"))
    weights = grouped.agg(F.sum(weight).alias("weight"))
    totals = running_sum(weights, "total", col("weight"), [], ["key"])
    lower_bounds = totals.groupBy(expr(f"(total - weight) div {shard_weight:d}")).agg(
        F.min("key")
    )
    return np.sort(lower_bounds.toArrow()[1].to_numpy())[1:]


def _runs(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(shards, prepend=-1)), len(shards)]
        ):
            yield int(shards[start]), batch.slice(start, end - start)


def _write_commit_marker(folder: str, shard: int, entries: pa.RecordBatch) -> None:
    with new_file(folder, f"{shard:06d}.json") as stream:
        stream.write(
            json.dumps({"shard": shard, "entries": entries.to_pylist()}).encode()
        )


def write_sorted_shards(
    rows: DataFrame,
    folder: str,
    order_by: Sequence[str],
    bounds: np.ndarray,
    write: Callable[[int, Batches], list[dict]],
    schema: str,
) -> DataFrame:
    """Shuffle the rows once, and stream each shard to ``write`` in ascending order, nulls first.

    The first ``order_by`` column must be the key used for ``bounds``. ``write`` takes a shard's index
    and batches and returns manifest entries matching ``schema``, which form the lazily evaluated
    result. Shards with a commit marker in ``folder`` are skipped; their entries come from the marker.
    """
    spark = rows.sparkSession
    markers_dir = f"{folder}/{COMMIT_MARKERS_DIR}"
    resumable = files.exists(spark, markers_dir)
    broadcast_bounds = spark.sparkContext.broadcast(bounds)
    entry_schema = to_arrow_schema(StructType.fromDDL(schema))

    @arrow_udf("int")
    def get_shard_index(keys: pa.Array) -> pa.Array:
        keys = keys.fill_null(_MIN_KEY).to_numpy()
        return pa.array(
            np.searchsorted(broadcast_bounds.value, keys, side="right"), pa.int32()
        )

    def write_partition(batches: Batches) -> Batches:
        for shard, runs in groupby(_runs(batches), key=lambda run: run[0]):
            entries = pa.RecordBatch.from_pylist(
                write(shard, (batch for _, batch in runs)), entry_schema
            )
            if resumable:
                _write_commit_marker(markers_dir, shard, entries)
            yield entries

    def sort_and_write(sharded_df: DataFrame) -> DataFrame:
        sorted_df = sharded_df.repartitionById(
            len(bounds) + 1, "shard"
        ).sortWithinPartitions(*order_by)
        return map_batches(sorted_df, write_partition, schema)

    sharded_df = rows.withColumn("shard", get_shard_index(order_by[0]))
    if not (marker_paths := files.glob(spark, markers_dir, "[0-9]*.json")):
        return sort_and_write(sharded_df)
    committed_df = spark.read.json(
        marker_paths, f"shard int, entries array<struct<{schema}>>", mode="FAILFAST"
    )
    pending_df = lookup(
        sharded_df, committed_df.select("shard"), "shard", "left_anti"
    ).select(*sharded_df.columns)
    return sort_and_write(pending_df).union(committed_df.select(inline("entries")))
