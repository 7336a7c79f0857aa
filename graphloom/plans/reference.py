"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file states, over the delivered tables registered
as views under their own names, what the query of the same name returns.
The test suite runs them in DuckDB and compares with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every query with reference SQL."""
    return {p.stem: p.read_text().strip() for p in sorted(SQL_DIR.glob("*.sql"))}
