"""DuckDB statements of what some jobs return, written independently of the Spark
code and used by the tests to check it.  Each file is named for the job it states;
the raw tables are views under their own names."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
