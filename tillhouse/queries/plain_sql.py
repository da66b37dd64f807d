"""DuckDB reference queries that define each built-in job's expected output from the input tables.

A query may reference CTEs from the shared files listed on its ``-- uses:`` line.
Implementation-dependent columns, such as surrogate ids and estimates, are omitted.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("tillhouse.queries") / "sql"


def list_sql_jobs() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def prepend_shared_ctes(statement: str, *cte_files: str) -> str:
    """Prepend the CTEs from the named shared files to a SQL statement."""
    if not cte_files:
        return statement
    ctes = ",\n".join(
        (_SQL_DIR / "shared" / f"{name}.sql").read_text().rstrip() for name in cte_files
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{statement}\n)"


def build_job_sql(job: str) -> str:
    """Build a job's full SQL statement, including its shared CTEs."""
    return prepend_shared_ctes(_read_sql(job), *_listed(job, "uses"))


def get_omitted_columns(job: str) -> list[str]:
    """Return the output columns omitted from a job's SQL, as listed on its ``-- open:`` line."""
    return _listed(job, "open")


def covers_all_columns(job: str) -> bool:
    return not get_omitted_columns(job)


def _read_sql(job: str) -> str:
    return (_SQL_DIR / f"{job}.sql").read_text()


def _listed(job: str, directive: str) -> list[str]:
    match = re.search(rf"^-- {directive}: (.+)$", _read_sql(job), re.MULTILINE)
    return match[1].split(", ") if match else []
