"""Types for declaring JSON document schemas."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from mortise.schemas.tables import Table


class FieldType(Enum):
    """The expected type of a JSON value. There is no coercion: ``"3"`` and ``3.0`` are not ints."""

    STRING = auto()
    INT = auto()  # no fraction or exponent, fits in 32 bits
    LONG = auto()  # no fraction or exponent, fits in 64 bits
    DOUBLE = auto()  # has a fraction or an exponent
    LONG_OR_DOUBLE = auto()
    NUMBER = auto()  # a number of any magnitude
    OBJECT_ID = auto()  # 24 lower-case hex digits
    INSTANT = auto()  # 2025-05-01T08:00:00Z, with or without milliseconds
    WALL_TIME = auto()  # 2025-05-01 08:00:00
    DAY = auto()  # 2025-05-01
    ARRAY = auto()
    OBJECT = auto()


@dataclass(frozen=True)
class Field:
    """A document field and its validation rules. Undeclared fields are always allowed.

    ``optional`` allows a missing field, while ``nullable`` allows an explicit null. Arrays declare
    an ``item`` and objects declare ``fields``. ``one_of`` requires an exact match, and ``lon_lat``
    requires a valid longitude/latitude pair. If ``checked`` is false, the field never fails
    validation and is parsed only when its type matches.
    """

    name: str
    kind: FieldType = FieldType.STRING
    optional: bool = False
    nullable: bool = False
    one_of: tuple[str, ...] = ()
    pattern: str | None = None
    min_length: int | None = None
    minimum: int | None = None
    item: Field | None = None
    size: int | None = None
    lon_lat: bool = False
    fields: tuple[Field, ...] = ()
    checked: bool = True


@dataclass(frozen=True)
class Collection:
    """The schema of a named document collection. ``unique`` lists its unique key constraints."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()

    def field(self, name: str) -> Field:
        """Return the top-level field called ``name``."""
        return {field.name: field for field in self.fields}[name]


_COLUMN_TYPE_TO_FIELD_TYPE = {
    "string": FieldType.STRING,
    "int": FieldType.INT,
    "bigint": FieldType.LONG,
    "timestamp": FieldType.INSTANT,
    "timestamp_ntz": FieldType.WALL_TIME,
    "date": FieldType.DAY,
}


def payload_fields(
    table: Table, *column_names: str, partial: bool = False
) -> tuple[Field, ...]:
    """Build a JSON payload schema from the given columns of ``table``.

    A field is optional if its column is nullable or has a default. In a ``partial`` payload, as
    used for updates, every field is optional.
    """
    return tuple(
        Field(
            column.name,
            _COLUMN_TYPE_TO_FIELD_TYPE[column.type],
            optional=partial or column.nullable or column.default is not None,
            nullable=column.nullable,
        )
        for column in map(table.column, column_names)
    )
