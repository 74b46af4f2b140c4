"""Load the DuckDB reference queries that compute expected job results independently of Spark.

A job's query is stored as ``<job_name>.sql`` in its package. A ``{{name}}`` placeholder expands to
the snippet ``shared_sql/name.sql``. Decimals are cast to double via string, because only that
conversion is correctly rounded in DuckDB.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def load_expected_sql(job: Callable) -> str | None:
    """Return the job's reference query over views named after the tables, or ``None`` if absent."""
    sql_file = files(job.__module__) / f"{job.__name__}.sql"
    return (
        expand_snippets(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_snippets(sql: str) -> str:
    """Recursively replace ``{{name}}`` placeholders with their shared SQL snippets."""

    def load_snippet(match: re.Match) -> str:
        path = files(__package__) / "shared_sql" / f"{match[1]}.sql"
        return expand_snippets(path.read_text(encoding="utf-8").rstrip())

    return re.sub(r"\{\{(\w+)\}\}", load_snippet, sql)
