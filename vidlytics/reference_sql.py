"""Reference SQL (DuckDB dialect) stating what some analyses return.

Each statement lives in ``plans/sql/<analysis>.sql`` and reads the stored
tables as views under their own names. The tests compare the Spark results
with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "plans" / "sql"


def load_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_reference_sql()
