"""Run this package's Python code on executors, over size-limited Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import mortise
from mortise.llm.workers import working_on
from mortise.sources import files
from mortise.sources.scratch import shared_folder

Batches = Iterator[pa.RecordBatch]

SLICE_SIZE = 2**20

_BATCH_SIZE_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, so it need not be installed there.

    If the library was imported from an archive, it is assumed to have been shipped with ``--py-files``.
    """
    sc = spark.sparkContext
    package_dir = Path(mortise.__file__).parent
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = (
        f"{files.create_temp_folder(spark, shared_folder(spark))}/mortise-library.zip"
    )
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _shipped_contexts.add(sc)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library and set a small Arrow batch size, unless one is already configured.

    Several copies of each batch are held off-heap and in Python. The setting is not restored,
    because Spark reads it at execution time; it does not affect results.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_SIZE_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_SIZE_CONF_KEY, 4 * SLICE_SIZE)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library available on the executors."""
    step_id = uuid.uuid4()

    def run(batches: Batches) -> Batches:
        with working_on(step_id):
            yield from func(batches)

    _prepare_session(df.sparkSession)
    # Spark cannot pass columns with dots in their names to Python. Results are matched by position.
    safe_names = (
        name if name.isidentifier() else f"_column{i}"
        for i, name in enumerate(df.columns)
    )
    return df.toDF(*safe_names).mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``applyInArrow``, making this library available on the executors.

    Each group must fit in memory.
    """
    step_id = uuid.uuid4()

    def run(group: pa.Table) -> pa.Table:
        with working_on(step_id):
            return func(group)

    _prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(run, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, size: int = SLICE_SIZE
) -> Batches:
    """Split batches into slices holding about ``size`` bytes or list items of ``column`` each.

    Rows are never split, so a task's working memory depends on ``size`` and on its largest row.
    """
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = (
            np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
            // size
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def derive_columns(
    df: DataFrame,
    source_column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    derived_ddl: str,
    keep_source: bool = False,
) -> DataFrame:
    """Apply ``func`` to ``source_column`` and append the columns described by ``derived_ddl``.

    The source column is dropped unless ``keep_source`` is set. Other columns are preserved unless a
    derived column has the same name. There is no shuffle, and each input row yields one output row.
    """
    derived_schema = StructType.fromDDL(derived_ddl)
    names = [name.lower() for name in df.columns]
    source_index = names.index(source_column.lower())
    dropped_names = {name.lower() for name in derived_schema.names} | (
        set() if keep_source else {names[source_index]}
    )
    passthrough_indices = [
        i for i, name in enumerate(names) if name not in dropped_names
    ]
    schema = StructType(
        [df.schema[i] for i in passthrough_indices] + derived_schema.fields
    )

    def transform_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, source_index):
            columns = [
                *batch.select(passthrough_indices).columns,
                *func(batch[source_index]),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return map_batches(df, transform_batches, schema)
