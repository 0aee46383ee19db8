"""Tables clustered for fast lookups, written once and reused until their input changes."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from mortise.operators.joins import MAX_PUSHED_KEYS, filter_by_keys
from mortise.schemas.tables import Table
from mortise.sources.ranges import FILE_COLUMN, RangedTable
from mortise.sources.source import Source
from mortise.sources.store import Store


def fingerprint_settings(*settings: object) -> str:
    """Return a short hash of the inputs and settings used to build a table."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:32]


def ensure_clustered_table(
    source: Source,
    store: Store,
    name: str,
    inputs: Sequence[Table],
    build_df: Callable[[], DataFrame],
    sort_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return table ``name`` with the requested clustering, writing it only if missing or stale.

    The table is stamped with a fingerprint of its layout and the files of its ``inputs``.
    """
    fingerprint = fingerprint_settings(
        source.fingerprint(inputs), list(sort_by), list(partition_by)
    )
    if store.is_stamped(name, fingerprint):
        return store.read(name)
    written = store.write_clustered(name, build_df(), sort_by, partition_by)
    # Don't stamp an empty partitioned table: it has no files and cannot be read back.
    if written.inputFiles():
        store.stamp(name, fingerprint)
    return written


def ensure_sorted_copy(
    source: Source, store: Store, table: Table, sort_by: Sequence[str | Column]
) -> DataFrame:
    """Return a source table's sorted copy of the same name, via :func:`ensure_clustered_table`."""
    return ensure_clustered_table(
        source, store, table.name, [table], lambda: source.rows(table), sort_by
    )


def lookup_in_sorted_copy(
    source: Source,
    store: Store,
    table: Table,
    sort_by: Sequence[str | Column],
    keys: DataFrame,
) -> DataFrame:
    """Look up distinct ``keys`` in the first sort column of an :func:`ensure_sorted_copy` table.

    Small key sets are pushed down to Parquet. Larger ones are joined to file ranges to skip files.
    """
    sorted_df = ensure_sorted_copy(source, store, table, sort_by)
    column = sort_by[0]
    if keys.limit(MAX_PUSHED_KEYS + 1).count() <= MAX_PUSHED_KEYS:
        return filter_by_keys(sorted_df, column, keys)
    return (
        RangedTable.of(store, table.name, [column])
        .rows_for(column, keys)
        .drop(FILE_COLUMN)
    )
