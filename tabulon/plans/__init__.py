"""Analytics jobs.

Each module holds ``DataFrame -> DataFrame`` transforms and ``*_job(spark,
data_dir)`` entry points that read their tables from a folder of Parquet
files.  Beside a job's code lies ``<job>.sql``, a DuckDB statement stating
what the job returns over the same tables; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The DuckDB statement stating the result of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def result_sql_names() -> list[str]:
    """Names of all jobs that have a DuckDB statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
