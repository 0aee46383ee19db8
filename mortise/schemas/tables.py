"""Types for declaring table schemas: typed columns, defaults, keys and check constraints."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum


class TimeDefault(Enum):
    """A column default derived from the write timestamp."""

    NOW = "now"
    TODAY = "today"


class OnDelete(Enum):
    """The ``ON DELETE`` referential action of a foreign key."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set null"


@dataclass(frozen=True)
class Attribute:
    """A column and its constraints. Nulls pass every check except the ``nullable`` check.

    ``one_of`` matching is case- and accent-insensitive. ``default`` applies only when a write
    omits the column.
    """

    name: str
    type: str
    nullable: bool = False
    default: TimeDefault | str | int | bool | None = None
    max_length: int | None = None
    one_of: tuple[str, ...] = ()
    minimum: int | None = None
    maximum: int | None = None
    unsigned_bits: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of ``parent``. Key updates always cascade."""

    column: str
    parent: Table
    on_delete: OnDelete


@dataclass(frozen=True)
class Check:
    """A named SQL check constraint. Only false results are reported, against ``column``."""

    rule: str
    column: str
    condition: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table schema whose first column is the primary key.

    A ``feed`` has at-least-once delivery, so rows with the same key are exact duplicates.
    A table that is not ``landed`` has no input files and is populated by requests.
    Rows without an id get one from the table's auto-increment counter. With ``counter_follows``,
    the counter also advances to any higher stored id; otherwise only generating an id advances it.
    """

    name: str
    columns: tuple[Attribute, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[Check, ...] = ()
    feed: bool = False
    landed: bool = True
    counter_follows: bool = False

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        """The column names in their declared order."""
        return [column.name for column in self.columns]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers and ``CREATE TABLE``."""
        return ", ".join(f"`{column.name}` {column.type}" for column in self.columns)

    def column(self, name: str) -> Attribute:
        """Return the column called ``name``."""
        return self.columns[self.names.index(name)]

    def __repr__(self) -> str:
        return f"Table({self.name})"
