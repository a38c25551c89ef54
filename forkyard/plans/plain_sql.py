"""Plain-SQL statements of what the warehouse queries return.

Each ``<name>.sql`` beside this module is the final SELECT of one query; the
shared ``warehouse_views.sql`` holds the definitions it builds on.  They are
written for DuckDB over the raw feed tables and serve as an independent check
of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_VIEWS = "warehouse_views.sql"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.name != _VIEWS)


def plain_sql(name: str) -> str:
    """The full statement for one query: shared definitions plus its SELECT."""
    body = (_HERE / f"{name}.sql").read_text()
    views = (_HERE / _VIEWS).read_text()
    return f"{views}\n{body}"
