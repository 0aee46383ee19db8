"""Register a store's tables in the Spark catalog so they can be queried with SQL."""

import hashlib
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from mortise.sources import files
from mortise.sources.store import COMMIT_OPTIONS, Store


def create_tables(store: Store, domain: str, schemas: Mapping[str, str]) -> str:
    """Create a database and empty tables from the given DDL schemas, if they do not exist.

    Returns the database name: the domain plus a hash of the store's root path. This isolates
    loads into different folders from each other.
    """
    spark = store.spark
    database = f"{domain}_{hashlib.sha256(store.root.encode()).hexdigest()[:12]}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :root", {"root": store.root}
    )
    for name, ddl in schemas.items():
        empty_folder = f"{store.root}/{name}/empty"
        files.make_folder(spark, empty_folder)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet LOCATION :empty",
            {"empty": empty_folder},
        )
    return database


def publish_tables(store: Store, database: str, table_names: Iterable[str]) -> None:
    """Set each table's location to its current version in the store, in the given order."""
    for name in table_names:
        sql_args = {"current": store.location(name)}
        store.spark.sql(
            f"ALTER TABLE {database}.{name} SET LOCATION :current", sql_args
        )


def _get_version_table_name(store: Store, folder: str) -> str:
    return f"{create_tables(store, 'buckets', {})}.t{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def write_bucketed(
    store: Store, name: str, rows: DataFrame, key: str, n_buckets: int
) -> None:
    """Overwrite a table, bucketed and sorted by ``key``, with one file per bucket."""
    folder = store.next_version(name)
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    writer.saveAsTable(
        _get_version_table_name(store, folder), "parquet", path=folder, **COMMIT_OPTIONS
    )


def read_bucketed(store: Store, name: str, key: str, n_buckets: int) -> DataFrame:
    """Read a table written by :func:`write_bucketed` in any session, with its bucketing metadata."""
    folder = store.location(name)
    table_name = _get_version_table_name(store, folder)
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({store.read(name).schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets:d} BUCKETS LOCATION :folder",
        {"folder": folder},
    )
    return store.spark.table(table_name)
