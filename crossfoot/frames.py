"""DataFrame helpers shared by all operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Transform = Callable[[DataFrame], DataFrame]


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, since flattened column names contain dots."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Convert a literal column name to a Column, or return a Column unchanged."""
    return F.expr(quoted(value)) if isinstance(value, str) else value


def has_columns(df: DataFrame, *names: str) -> bool:
    """Return whether the DataFrame has all the named columns."""
    return set(names) <= set(df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated once per row.

    Catalyst inlines a regular column's expression into every filter that uses it. It cannot do that
    with the output of a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive work if there are fewer input files than cores.

    Large tables already have enough files and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if len(df._jdf.inputFiles()) < parallelism else df
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few config rows that can be evaluated without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )
