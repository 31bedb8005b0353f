"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each query's SQL lives in ``sql/<query>.sql`` beside this module; tests compare the
Spark query with it. The raw tables are views named after the tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
