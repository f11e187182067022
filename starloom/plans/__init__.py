"""Query plans: star-schema builders, lookup tables, the immigration model,
reports, quality checks and end-to-end jobs.

``expected_sql()`` returns the DuckDB SQL kept beside the plans as an
independent statement of what a query returns; the tests compare each
query with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def expected_sql() -> dict[str, str]:
    """Query name to DuckDB SQL over the raw tables registered as views."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
