"""Reference SQL queries that define each job's expected output, in DuckDB's dialect.

The queries favour clarity over scalability, and the tests compare each job with its reference
query. A query may use the tables in a data folder and the shared CTEs in ``terms.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_TERMS_PATH = Path(__file__).with_name("terms.sql")


def prepend_shared_terms(query: str) -> str:
    """Prepend the shared CTEs to make a query self-contained."""
    return f"{_SHARED_TERMS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def read_job_sql(job: Callable, name: str) -> str | None:
    """Read the query in ``<name>.sql`` next to the job's module, or return ``None`` if missing."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{name}.sql")
    return (
        prepend_shared_terms(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def get_sql_definition(job: Callable) -> str | None:
    """Return the reference query for the job's full result, or ``None`` if it has none."""
    return read_job_sql(job, job.__name__)
