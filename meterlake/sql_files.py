"""Load the reference SQL for queries, to run in DuckDB against a data directory's datasets.

SQL files live in the sql folder of the query's package. A file that reproduces the full result is
named after the query function. If a result includes IDs, estimates or predictions, a file named
after what it computes may cover the rest. Tests compare query results against these statements.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def read_query_sql(query: Callable) -> str | None:
    """Return the SQL for a query's full result, or None if it has no SQL equivalent."""
    return (
        read_named_sql(query, query.__name__)
        if _sql_path(query, query.__name__).exists()
        else None
    )


def read_named_sql(query: Callable, name: str) -> str:
    """Read the named SQL file from the query's package."""
    return _sql_path(query, name).read_text(encoding="utf-8")


def _sql_path(query: Callable, name: str) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{name}.sql"
