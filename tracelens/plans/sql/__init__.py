"""Plain SQL stating what some jobs return, one ``<job>.sql`` file per job.

Each statement reads the job's input tables as views under their table names
and needs no Spark: the test suite runs them on DuckDB and compares the
results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent


def statement(job: str) -> str:
    """The SQL text stating what ``job`` returns."""
    return (FOLDER / f"{job}.sql").read_text()


def jobs_with_statements() -> list[str]:
    return sorted(p.stem for p in FOLDER.glob("*.sql"))
