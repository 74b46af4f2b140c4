"""Backfill a check's results into a table partitioned by month."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crossfoot.frames import create_literal_df
from crossfoot.sinks.keyed_table import KeyedTable
from crossfoot.storage import materialize, read_table, replace_partitions, write_table

logger = logging.getLogger(__name__)


def backfill(
    spark: SparkSession,
    compare: Callable[[list[str]], DataFrame],
    months: Collection[str],
    folder: str,
    rerun: Collection[str] = (),
) -> DataFrame:
    """Compare unfinished months and those in ``rerun``, then return all stored details.

    ``compare`` receives all pending months in one call and returns their details with a
    ``run_month`` column, so the inputs are read only once. Each month is one partition of
    ``details`` and is marked finished only after it is written.
    """
    month_schema = StructType().add("run_month", "string")
    finished_months = KeyedTable(
        spark, f"{folder}/finished_months", month_schema, ["run_month"]
    )
    pending_months = sorted(
        (set(months) - collect_run_months(finished_months.read())) | set(rerun)
    )
    logger.info("Months to compare: %s", ", ".join(pending_months) or "none")
    details = compare(pending_months)
    path = f"{folder}/details"
    if pending_months:
        details = materialize(details)
        replace_partitions(details, path, ["run_month"])
        for empty_month in set(pending_months) - collect_run_months(details):
            write_table(
                details.drop("run_month").limit(0), f"{path}/run_month={empty_month}"
            )
        finished_months.upsert(
            create_literal_df(
                spark, [(month,) for month in pending_months], month_schema
            )
        )
    return read_table(spark, path, details.schema)


def collect_run_months(df: DataFrame) -> set[str]:
    """Collect distinct non-null ``run_month`` values. The result is small: one value per month."""
    return {
        row.run_month for row in df.select("run_month").dropna().distinct().collect()
    }
