"""Shared fixtures for the Spark session, sample tables and small test DataFrames."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossfoot.session import SMALL_DATA_SETTINGS, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **SMALL_DATA_SETTINGS,
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone; this one has DST transitions at midnight.
        "spark.sql.session.timeZone": "America/Santiago",
        # On small inputs, whole-stage code generation takes longer than execution.
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with a view for each sample table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        yield connection


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(ddl, *rows):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def settings(spark):
    """Override Spark configuration for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def generated_code(settings):
    """Enable whole-stage code generation, which is Spark's default."""
    settings({"spark.sql.codegen.wholeStage": "true"})


@pytest.fixture
def small_tables(data_dir, tmp_path_factory):
    """Return a factory that writes Parquet tables using the sample tables' schemas.

    Specify each table as space-separated column names, or ``None`` for all columns, followed by
    its rows. The factory returns the output directory.
    """

    def write_tables(**tables):
        output_dir = tmp_path_factory.mktemp("tables")
        for name, (columns, *rows) in tables.items():
            schema = pq.read_schema(f"{data_dir}/{name}.parquet")
            column_names = columns.split() if columns else schema.names
            assert set(column_names) <= set(schema.names)
            records = [dict(zip(column_names, row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
            )
        return str(output_dir)

    return write_tables
