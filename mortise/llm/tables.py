"""Read and fingerprint the Parquet tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from mortise.sources import files

_SMALL_TABLE_BYTES = 24 * 2**20
_BYTES_PER_TASK = 2**19


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fingerprint(spark: SparkSession, folder: str, *names: str) -> str:
    """Return a hash of the tables' file listings, without reading file contents."""
    return files.fingerprint(spark, [f"{folder}/{name}.parquet" for name in names])


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(doc_id, text)`` for processing that is much more expensive than the scan.

    A small table often has one row group and would run as one task, so it is repartitioned across cores.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    size_bytes = files.size_in_bytes(spark, f"{folder}/documents.parquet")
    n_partitions = min(
        size_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        docs.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < _SMALL_TABLE_BYTES
        else docs
    )
