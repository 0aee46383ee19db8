"""Helpers for building test inputs. All names, numbers and addresses in the tests are fictional."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mortise.schemas.campus import CAMPUS_TABLES
from mortise.schemas.estate import LISTINGS, PARTNER_LISTINGS
from mortise.schemas.requests import APP_REQUESTS, OFFICE_REQUESTS
from mortise.schemas.restaurant import RESTAURANT_TABLES

_OTHER_TABLES = (LISTINGS, PARTNER_LISTINGS, APP_REQUESTS, OFFICE_REQUESTS)
TABLES = {
    table.name: table for table in RESTAURANT_TABLES + CAMPUS_TABLES + _OTHER_TABLES
}
LANDED_TABLE_NAMES = [name for name, table in TABLES.items() if table.landed]

NOON = datetime(2025, 8, 1, 12, tzinfo=timezone.utc)

Rows = Sequence[tuple | dict]


def hours(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after ``NOON``."""
    return NOON + timedelta(hours=offset)


def oid(number: int) -> str:
    """Format ``number`` as a 24-digit hexadecimal document ID."""
    return f"{number:024x}"


def make_request(
    request_id: int, kind: str, payload: dict | str | None = None, **columns: object
) -> dict:
    """Build a request of a kind such as ``"diners INSERT"``, by default a statement of its own."""
    target, op = kind.split()
    return {
        "request_id": request_id,
        "statement_id": request_id,
        "target": target,
        "op": op,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        "sent_at": NOON,
        **columns,
    }


def add_file(input_dir: Path, table_name: str, rows: Rows) -> Path:
    """Append a Parquet file to a table. Each row is a dict or a tuple of leading column values."""
    table = TABLES[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(table.names, row)) for row in rows
    ]
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_file)
    return part_file


def make_input(
    base_dir: Path, tables: Mapping[str, Rows] | None = None, **extra_tables: Rows
) -> str:
    """Write all input tables under ``base_dir / "input"``. Unspecified tables are empty."""
    rows_by_table = {**(tables or {}), **extra_tables}
    for name in LANDED_TABLE_NAMES:
        add_file(base_dir / "input", name, rows_by_table.get(name, ()))
    return str(base_dir / "input")


def read_sample(sample_dir: Path) -> dict[str, list[dict]]:
    """Read the input tables from a sample directory."""
    return {
        name: pq.read_table(sample_dir / f"{name}.parquet").to_pylist()
        for name in LANDED_TABLE_NAMES
    }


def corrupt_tables(
    tables: Mapping[str, list[dict]], seed: int = 1
) -> dict[str, list[dict]]:
    """Return shuffled copies of the tables with injected nulls, value collisions and duplicates."""
    rng = random.Random(seed)
    protected_columns = {
        "id",
        "_id",
        "request_id",
        "statement_id",
        "target",
        "op",
        "sent_at",
    }
    corrupted_tables = {}
    for name, original_rows in tables.items():
        rows = list(
            {row[TABLES[name].key]: dict(row) for row in original_rows}.values()
        )
        for row in rows:
            for column in sorted(row.keys() - protected_columns):
                if rng.random() < 0.01:
                    row[column] = None
                elif rng.random() < 0.02:
                    row[column] = rng.choice(original_rows[:20])[column]
        if TABLES[name].feed:
            rows += rng.choices(rows, k=len(rows) // 20) + [rows[0]] * 50
        rng.shuffle(rows)
        corrupted_tables[name] = rows
    return corrupted_tables
