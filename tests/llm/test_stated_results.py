"""Check that corpus jobs with reference SQL match the results computed by DuckDB."""

import pytest

from crossfoot.__main__ import main
from crossfoot.jobs.expected import load_expected_sql
from crossfoot.llm.queries import JOBS
from tests.support import assert_same_rows, rows

JOBS_WITH_SQL = {job.__name__: job for job in JOBS if load_expected_sql(job)}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_cli_output_matches_reference_sql(spark, duck, data_dir, folder, name):
    expected = duck.sql(load_expected_sql(JOBS_WITH_SQL[name]))
    main([name, "--data", data_dir, "--output", folder], JOBS_WITH_SQL)
    output_df = spark.read.parquet(f"{folder}/results/{name}")

    assert output_df.columns == expected.columns
    assert_same_rows(rows(output_df), expected.fetchall())
