"""Identifiers for rows and for *cells*: key values that only one row can own at a time.

A cell is a primary key value (a *slot*) or a unique key value (a *token*). Row identifiers are
stable across key changes: a stored row is identified by its initial slot, and a new row by the step
that inserts it. Tokens refer to parents by row identifier, so key changes do not affect them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    struct,
    substring_index,
    transform,
    zip_with,
)

from mortise.operators.admission import unique_key_tokens
from mortise.schemas.tables import OnDelete, Table

_REFERENCES_TYPE = "array<struct<cell: string, action: string>>"
_CLAIMS_TYPE = "array<struct<text: string, refs: array<int>>>"


def slot(table: Table | Column, key: Column | str) -> Column:
    """Build the slot ``<table>/<id>``, or null for a null id. ``table`` may be a name column."""
    table_name = lit(table.name) if isinstance(table, Table) else table
    return concat(
        table_name, lit("/"), (col(key) if isinstance(key, str) else key).cast("string")
    )


def extract_slot_id(cell: Column) -> Column:
    """Extract the id of a slot, or the initial id of a stored row. Returns null otherwise."""
    return substring_index(cell, "/", -1).try_cast("bigint")


def serialize_unique_key(table: Table, key: Sequence[str]) -> Column:
    """Serialize a unique key's values, excluding foreign keys. Returns null if any is null."""
    non_fk_columns = [
        name for name in key if name not in {fk.column for fk in table.foreign_keys}
    ]
    values = unique_key_tokens([non_fk_columns])[0] if non_fk_columns else lit("")
    return concat(lit(f"{table.name}#{table.unique.index(tuple(key))}"), values)


def reference(cell: Column, on_delete: OnDelete | None = None) -> Column:
    """Build a reference requiring a row to own ``cell``; ``on_delete`` makes that row a parent."""
    return struct(
        cell.alias("cell"),
        lit(on_delete and on_delete.value).cast("string").alias("action"),
    )


def references(table: Table, **overrides: Column) -> Column:
    """Build one reference per foreign key. ``overrides`` gives cells to look up instead of ids."""
    structs = (
        reference(overrides.get(fk.column, slot(fk.parent, fk.column)), fk.on_delete)
        for fk in table.foreign_keys
    )
    return array(*structs).cast(_REFERENCES_TYPE)


def claims(table: Table, *extra_cells: Column) -> Column:
    """List a row's unique keys and ``extra_cells`` as serialized values with reference indices."""
    fk_columns = [fk.column for fk in table.foreign_keys]
    keys = [
        (
            serialize_unique_key(table, key),
            [fk_columns.index(name) for name in key if name in fk_columns],
        )
        for key in table.unique
    ]
    keys += [(text, []) for text in extra_cells]
    structs = (
        struct(text, lit(ref_indices).cast("array<int>")) for text, ref_indices in keys
    )
    return array(*structs).cast(_CLAIMS_TYPE)


def tokens(claims_col: Column | str, parents: Column) -> Column:
    """Build tokens by appending parent row identifiers to claims, dropping any with a null part."""

    def build_token(claim: Column) -> Column:
        return aggregate(
            claim["refs"],
            claim["text"],
            lambda acc, index: concat(acc, lit(" "), parents[index]),
        )

    return coalesce(array_compact(transform(claims_col, build_token)), array())


def ties(parents: Column, refs: Column) -> Column:
    """List a row's parents as ``(parent, action)``."""
    zipped = zip_with(parents, refs, lambda parent, ref: struct(parent, ref["action"]))
    parent_links = zipped.cast("array<struct<parent: string, action: string>>")
    return F.filter(
        parent_links,
        lambda link: link["parent"].isNotNull() & link["action"].isNotNull(),
    )
