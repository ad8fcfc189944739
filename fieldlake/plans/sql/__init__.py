"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``NAME.sql`` file is a self-contained query over the deployment's
tables registered as views under their own names; tests compare the Spark
job of the same name with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def sql_text(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
