"""Reference SQL implementations of the jobs, in the DuckDB dialect.

A job's reference query is the file `sql/<job>.sql` in the job's package. It reads the raw tables
and the CTEs in `models/sql/star_schema.sql`, and is not optimized for performance. The tests
compare each job's output with its reference query.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference SQL as one statement over the raw tables, or None if absent."""
    package = job.__module__.rpartition(".")[0] or job.__module__
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return (
        with_raw_table_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_raw_table_ctes(statement: str) -> str:
    """Prepend the shared star schema CTEs to `statement`."""
    ctes = (files("starloom.models") / "sql" / "star_schema.sql").read_text("utf-8")
    return f"{ctes}\nSELECT * FROM (\n{statement}\n)"
