"""Reference SQL for the named queries, for checking them with DuckDB.

Each ``sql/<query>.sql`` file states, over views named like the raw tables,
what the query of that name returns.  The tests run them with DuckDB and
compare the results with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every query that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
