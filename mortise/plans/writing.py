"""Shared validation and write steps for jobs that apply requests to tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mortise.operators import admission, referential
from mortise.operators.constraints import normalize_enum_values
from mortise.operators.keys import get_max_id
from mortise.schemas.documents import Field
from mortise.schemas.requests import APP_REQUESTS
from mortise.schemas.tables import Table
from mortise.session import run_in_parallel
from mortise.sources.rewrite import Rewrite
from mortise.sources.scratch import materialize
from mortise.sources.source import Source
from mortise.sources.store import Store


def get_quarantine_name(name: str) -> str:
    """Return the name of the quarantine table for records rejected from table ``name``."""
    return f"quarantine/{name}"


def get_rejected_requests(judged: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected requests with their original columns, outcome and reasons."""
    request_columns = [name for name in APP_REQUESTS.names if name in judged.columns]
    return admission.refused(judged).select(
        *request_columns, "outcome", "reasons", *extra_columns
    )


def screen_inserts(
    requests: DataFrame, table: Table, fields: tuple[Field, ...]
) -> DataFrame:
    """Convert INSERT requests to rows of ``table`` with validation outcomes, but no keys yet.

    Columns missing from a payload get their default as of ``sent_at``. A row is rejected as
    invalid if its payload or a non-foreign-key value violates a constraint. Foreign keys are
    left to a separate referential integrity check.
    """
    rows = admission.apply_defaults(
        admission.judge_payloads(requests, fields), table, col("sent_at")
    )
    non_fk_columns = {field.name for field in fields} - {
        fk.column for fk in table.foreign_keys
    }
    return normalize_enum_values(
        admission.reject_invalid(rows, table, non_fk_columns), table
    )


def append_rows(
    source: Source,
    store: Store,
    new_rows: Mapping[Table, DataFrame],
    overwrites: Mapping[str, DataFrame],
) -> None:
    """Append rows to the source's tables without rewriting them, and replace ``overwrites``."""
    append_tasks = {
        table.name: partial(
            store.append, table.name, df.select(*table.names), source.locations(table)
        )
        for table, df in new_rows.items()
    }
    overwrite_tasks = {
        name: partial(store.write, name, df) for name, df in overwrites.items()
    }
    store.side_by_side(append_tasks | overwrite_tasks)


def append_accepted(
    source: Source, store: Store, table: Table, judged: DataFrame
) -> DataFrame:
    """Assign ids to accepted rows, append them to the table and quarantine rejected requests.

    Returns ``judged`` with the new ``id``.
    """
    with_ids = admission.assign_accepted_ids(
        judged, get_max_id(source.delivered(table)), "request_id"
    )
    quarantine = {get_quarantine_name(table.name): get_rejected_requests(judged)}
    append_rows(source, store, {table: admission.accepted(with_ids)}, quarantine)
    return with_ids


def read_database(source: Source, *tables: Table) -> dict[Table, DataFrame]:
    """Read the deduplicated rows of each table."""
    return {table: source.rows(table) for table in tables}


def write_database(
    store: Store, db: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Write each table under its own name and return the written DataFrames."""
    written = store.write_all({table.name: df for table, df in db.items()})
    return {table: written[table.name] for table in db}


def write_edits(
    store: Store, rewrite: Rewrite, updated_rows: DataFrame, judged: DataFrame
) -> None:
    """Write ``updated_rows`` in place of ``rewrite.rows`` and quarantine rejected requests."""
    quarantine_name = get_quarantine_name(rewrite.table.name)
    store.side_by_side(
        {
            rewrite.table.name: partial(rewrite.write, store, updated_rows),
            quarantine_name: partial(
                store.write, quarantine_name, get_rejected_requests(judged)
            ),
        }
    )


def write_deletes(
    source: Source,
    store: Store,
    db: Mapping[Table, DataFrame],
    deleted_keys: Mapping[Table, DataFrame],
) -> None:
    """Cascade validated deletes through the source's tables, rewriting only affected files."""
    cascade_targets = referential.find_cascade_targets(db, deleted_keys)

    def plan_rewrite(table: Table) -> Rewrite:
        if not table.landed:
            return Rewrite(table, db[table])
        return Rewrite.of(source, table, cascade_targets[table])

    rewrites = run_in_parallel(
        source.spark, {table: partial(plan_rewrite, table) for table in cascade_targets}
    )
    affected_rows = {table: rewrite.rows for table, rewrite in rewrites.items()}
    updated_tables = referential.apply_deletes({**db, **affected_rows}, deleted_keys)
    store.side_by_side(
        {
            table: partial(rewrites[table].write, store, df)
            for table, df in updated_tables.items()
        }
    )


def validate_delete_requests(
    source: Source, db: Mapping[Table, DataFrame], *tables: Table
) -> dict[Table, DataFrame]:
    """Validate each table's DELETE requests against the current state of ``db``."""

    def validate_table_deletes(table: Table) -> DataFrame:
        keys = source.requested_keys(table, "DELETE")
        return materialize(referential.validate_deletes(db, table, keys))

    return run_in_parallel(
        source.spark,
        {table: partial(validate_table_deletes, table) for table in tables},
    )


def rekey_table(
    source: Source, store: Store, table: Table, *child_tables: Table
) -> DataFrame:
    """Apply REKEY requests to ``table`` and its ``child_tables``, and quarantine rejected ones.

    Returns the ``(old_key, new_key)`` pairs that were applied.
    """
    requests = source.requests(table.name, "REKEY", "row_id", "new_id", "sent_at")
    validated = materialize(referential.validate_rekeys(requests, source.keys(table)))
    key_map = validated.filter("reason IS NULL").selectExpr(
        "row_id AS old_key", "new_id AS new_key"
    )
    updated_tables = referential.apply_rekeys(
        read_database(source, table, *child_tables), table, key_map
    )
    store.write_all(
        {
            **{updated_table.name: df for updated_table, df in updated_tables.items()},
            get_quarantine_name(table.name): validated.filter("reason IS NOT NULL"),
        }
    )
    return key_map
