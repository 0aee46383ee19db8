"""Insert a DataFrame into a database table, enforcing all of the table's constraints."""

from pyspark.sql import Column, DataFrame

from mortise.operators import admission
from mortise.operators.constraints import normalize_enum_values
from mortise.operators.keys import assign_ids, get_max_id
from mortise.operators.referential import Database
from mortise.schemas.tables import Table
from mortise.sources.scratch import materialize


class ConstraintViolation(ValueError):
    """Raised when an entire insert fails. ``refused`` holds the rejected rows and their reasons."""

    def __init__(self, table: Table, rejected: DataFrame):
        super().__init__(
            f"Rows for {table.name} were refused, one for {rejected.first().reasons}."
        )
        self.refused = rejected


def insert_rows(
    db: Database,
    table: Table,
    batch: DataFrame,
    order_col: str,
    *,
    strict: bool = True,
    after: int | None = None,
    now: Column | None = None,
) -> tuple[Database, DataFrame]:
    """Append ``batch`` to a table. Return the updated database and the rejected rows.

    ``batch`` has a subset of the table's columns and a unique integer ``order_col``. Missing
    columns get their defaults as of ``now``, and rows get consecutive ids starting at
    ``after + 1``. ``after`` defaults to the table's maximum id; pass it explicitly to avoid
    reusing the ids of deleted rows.

    If ``strict``, any invalid row fails the batch with a :class:`ConstraintViolation`. Otherwise
    rows are accepted or rejected as if they were inserted sequentially.
    """
    existing = db[table]
    validated = admission.mark_all_accepted(admission.apply_defaults(batch, table, now))
    validated = admission.reject_invalid(validated, table, table.names[1:])
    parent_keys = {
        fk.column: db[fk.parent].select(fk.parent.key) for fk in table.foreign_keys
    }
    validated = materialize(admission.reject_orphans(validated, parent_keys))
    # With fewer than two unique keys, a rejected row can only block a value that is already taken.
    has_multiple_keys = len(table.unique) > 1
    reject_duplicates = (
        admission.refuse_duplicates_in_turn
        if has_multiple_keys
        else admission.refuse_duplicates
    )
    validated = reject_duplicates(validated, table.unique, order_col, existing)

    rejected = admission.refused(validated)
    if strict and not rejected.isEmpty():
        raise ConstraintViolation(table, rejected)
    after = get_max_id(existing, table.key) if after is None else after
    new_rows = assign_ids(admission.accepted(validated), after, [order_col], table.key)
    new_rows = normalize_enum_values(new_rows, table).selectExpr(
        *(f"CAST(`{column.name}` AS {column.type})" for column in table.columns)
    )
    return {**db, table: existing.unionByName(new_rows)}, rejected
