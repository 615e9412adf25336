"""Reference SQL definitions of job outputs.

Each ``sql/<job>.sql`` file next to the job modules defines that job's expected output with default arguments. Queries
use the DuckDB dialect and read from views named after the input tables. Tests validate each job against its query.
"""

from importlib.resources import files

_SQL_DIRS = (files("pickcast.plans") / "sql", files("pickcast.streaming") / "sql")
_SHARED_VIEWS_NAME = "shared_views"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of jobs that have a SQL definition."""
    return sorted(
        {
            entry.name.removesuffix(".sql")
            for sql_dir in _SQL_DIRS
            for entry in sql_dir.iterdir()
        }
        - {_SHARED_VIEWS_NAME}
    )


def with_shared_views(query: str) -> str:
    """Prefix a query with the shared views of cleaned input that the SQL definitions depend on."""
    return f"{(_SQL_DIRS[0] / f'{_SHARED_VIEWS_NAME}.sql').read_text()}SELECT * FROM (\n{query}\n)"


def load_job_sql(job_name: str) -> str | None:
    """Return a job's full reference query, or None if its output is model-based, random or approximate."""
    for sql_dir in _SQL_DIRS:
        if (sql_dir / f"{job_name}.sql").is_file():
            return with_shared_views((sql_dir / f"{job_name}.sql").read_text())
    return None
