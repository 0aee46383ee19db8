"""Reference implementations of the jobs in plain DuckDB SQL.

Each query is named after its job, lives in the ``sql`` folder next to it, and reads the input
tables as views. Queries favor clarity over speed and use the job's default parameters. The tests
compare each job's output with its reference query. ``{{name}}`` includes the file of that name, so
queries can share common SQL.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the job ``name`` has a reference query."""
    return name in _files()


def load_sql(name: str) -> str:
    """Return the reference query for the job ``name``, with includes expanded."""
    sql = _files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{load_sql(match[1])}", sql)
