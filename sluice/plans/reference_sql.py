"""Reference SQL for queries whose result plain SQL can state, over the archive tables.

Each ``sql/<query>.sql`` file is an independent formulation of one query in
portable SQL (run by DuckDB in the tests) over views named after the
archive tables. The tests compare each Spark query with its reference.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
