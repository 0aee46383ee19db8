"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from mortise.session import run_in_parallel, is_local
from mortise.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mortise-"))
    return sc.getCheckpointDir()


def _get_scratch_root(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/mortise-scratch"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Context]:
    """Open a scope whose intermediate results are deleted on exit.

    Yields the outer context. Run code in that context to create results that outlive the scope.
    """
    outer_context = copy_context()
    with files.temporary_folder(spark, _get_scratch_root(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield outer_context
        finally:
            _scope.reset(token)


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder, deleted when the :func:`scratch_scope` or the application exits."""
    if not _scope.get():
        return files.create_temp_folder(spark, _get_scratch_root(spark))
    folder = f"{_scope.get()}/{uuid.uuid4().hex}"
    files.make_folder(spark, folder)
    return folder


def _write_and_read(rows: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in a :func:`scratch_folder` and read them back.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss. Parquet also
    enables column pruning downstream and gives the planner accurate size statistics, which
    determine whether the result can be broadcast in a join.
    """
    spark = rows.sparkSession
    return _write_and_read(rows, scratch_folder(spark), spark)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    actions = {index: partial(materialize, rows) for index, rows in enumerate(dfs)}
    return list(run_in_parallel(dfs[0].sparkSession, actions).values()) if dfs else []


def keeping_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a multi-pass operator to materialize its result and delete its intermediate data."""

    @wraps(operator)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        rows = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        with scratch_scope(rows.sparkSession) as outer_context:
            return outer_context.run(materialize, operator(*args, **kwargs))

    return wrapper


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a DataFrame bound to ``spark``, deleting its files on context exit."""
    with files.temporary_folder(spark, _get_scratch_root(spark)) as folder:
        yield _write_and_read(rows, folder, spark)
