"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from crossfoot.jobs.expected import load_expected_sql
from crossfoot.jobs.registry import discover_jobs
from tests.support import assert_same_rows, plan_text, rows

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_expected_sql(job)
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a mapping from each selected job's name to a future of its DataFrame and rows.

    Jobs run concurrently because a single job leaves most cores idle.
    """

    def run_job(name):
        result_df = JOBS_WITH_SQL[name](spark, data_dir)
        return result_df, rows(result_df)

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name)
        for name in (item.callspec.id for item in selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, duck, name):
    expected = duck.sql(load_expected_sql(JOBS_WITH_SQL[name]))
    expected_rows = expected.fetchall()
    result_df, actual_rows = results[name].result()

    assert expected_rows
    assert result_df.columns == expected.columns
    assert_same_rows(actual_rows, expected_rows)
    python_udf_pattern = r"EvalPython(?! \[parse_beyond_limits)"
    assert not re.search(
        f"CartesianProduct|NestedLoopJoin|{python_udf_pattern}", plan_text(result_df)
    )
