"""Test helpers for inspecting results and query plans."""

from __future__ import annotations

import json
import math
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from crossfoot.jobs.expected import load_expected_sql


def sort_rows(tuples):
    """Sort tuples by their non-float values (nulls first), then by their float values."""

    def sort_key(row):
        non_floats = [
            (value is not None, str(value))
            for value in row
            if not isinstance(value, float)
        ]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(tuples, key=sort_key)


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def values(df, column):
    """Collect a column's values, preserving the DataFrame's row order."""
    return [row[0] for row in df.select(column).collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def expected_rows(connection, job):
    """Run a job's reference SQL in DuckDB and return the rows as dicts."""
    result = connection.sql(load_expected_sql(job))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def read_table_rows(data_dir, table_name):
    """Read a sample table's rows as dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_parquet_rows(path):
    """Read rows as dicts from a directory's Parquet files, in file name and then row order."""
    files = sorted(Path(path).glob("*.parquet"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def list_data_files(path):
    """List Parquet files recursively. Rewrites are detectable because file names change."""
    return sorted(Path(path).rglob("*.parquet"))


def plan_text(df):
    """Return a DataFrame's current physical plan as a string."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return plan_text(df)


def call(response_id, body=None, **overrides):
    """Build an API call log row, serializing the body as JSON unless it is a string or None."""
    row = {
        "response_id": response_id,
        "request_id": 1,
        "account_id": 1,
        "feed": "keyword",
        "arguments": "{}",
        "page_no": 0,
        "page_size": 2,
        "max_pages": 10,
        "attempt": 1,
        "received_at": datetime(2026, 8, 1),
        "elapsed_ms": 10,
        "transport_error": None,
        "structured_body": None,
        "text_body": (
            body if body is None or isinstance(body, str) else json.dumps(body)
        ),
    }
    return tuple({**row, **overrides}.values())


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
