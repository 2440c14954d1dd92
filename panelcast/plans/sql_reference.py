"""DuckDB reference SQL of the jobs whose result SQL can state exactly.

Each ``.sql`` file beside this module computes one job's result over the raw
tables registered as views under their own names.  The tests run them and
compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
