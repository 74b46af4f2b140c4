"""Run multiple cases as a single job with a combined run log."""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crossfoot.concurrency import side_by_side
from crossfoot.frames import create_literal_df
from crossfoot.operators.compare import Comparison
from crossfoot.plans.cases import (
    LOG_SCHEMA,
    Case,
    CaseContext,
    CleanerRegistry,
    run_case,
)
from crossfoot.plans.pulls import PullResult
from crossfoot.sources.tables import TableResolver
from crossfoot.storage import is_committed, save_table

logger = logging.getLogger(__name__)

RUN_FOLDER_FORMAT = "%Y-%m-%d_%H-%M-%S"


def run_suite(
    spark: SparkSession,
    cases: Sequence[Case],
    tables: TableResolver,
    reports_folder: str,
    *,
    run_time: datetime | None = None,
    cleaners: CleanerRegistry | None = None,
    max_concurrency: int = 8,
) -> DataFrame:
    """Run the enabled cases and return the stored run log.

    Results are written to a folder named after the run time. To resume an interrupted run, pass
    the same ``run_time``; completed cases are skipped. If a case raises, the others still run and
    the exception is re-raised once they finish.
    """
    run_time = run_time or datetime.now()
    run_folder = get_run_folder(reports_folder, run_time)
    enabled_cases = [case for case in cases if case.enabled]
    log_paths = [f"{case.folder_in(run_folder)}/log" for case in enabled_cases]
    path_counts = Counter(log_paths)
    if duplicates := sorted(
        {
            case.name
            for case, log_path in zip(enabled_cases, log_paths)
            if path_counts[log_path] > 1
        }
    ):
        raise ValueError(
            f"Several cases have the same name and period: {', '.join(duplicates)}"
        )

    run = partial(run_case, cleaners=cleaners, query_date=run_time.date())
    pending_cases = [
        case
        for case, log_path in zip(enabled_cases, log_paths)
        if not is_committed(spark, log_path)
    ]
    logger.info(
        "Running %d of %d enabled cases in %s",
        len(pending_cases),
        len(enabled_cases),
        run_folder,
    )
    side_by_side(
        spark,
        (partial(run, case, tables, run_folder) for case in pending_cases),
        max_concurrency,
    )

    if log_paths:
        run_log_df = spark.read.schema(LOG_SCHEMA).parquet(*log_paths)
    else:
        run_log_df = create_literal_df(spark, [], LOG_SCHEMA)
    run_log_path = f"{run_folder}/run_log"
    if not pending_cases and is_committed(spark, run_log_path):
        stored_df = spark.read.schema(LOG_SCHEMA).parquet(run_log_path)
        if (
            stored_df.exceptAll(run_log_df)
            .union(run_log_df.exceptAll(stored_df))
            .isEmpty()
        ):
            return stored_df
    return save_table(run_log_df, run_log_path)


def get_run_folder(reports_folder: str, run_time: datetime) -> str:
    """Return the output folder for the given run time."""
    return f"{reports_folder}/{run_time:{RUN_FOLDER_FORMAT}}"


def cases_from_definitions(
    definitions_df: DataFrame,
    read_feed: Callable[[str, CaseContext], DataFrame | PullResult],
) -> list[Case]:
    """Build a case for each enabled draft definition.

    ``definitions_df`` is the output of ``catalogs.case_definitions``. ``read_feed`` reads a feed by
    name; the target is the table named in the definition. Definitions are fetched to the driver
    one partition at a time, with no row limit.
    """
    enabled_df = definitions_df.filter("enabled").orderBy(
        "sheet_id", "feed", "table_name"
    )
    return [
        Case(
            name=re.sub(
                r"[^A-Za-z0-9_.]+", "-", f"{row.sheet_id} {row.feed} {row.table_name}"
            ),
            feed=row.feed,
            table=row.table_name,
            source=partial(read_feed, row.feed),
            target=lambda context, table_name=row.table_name: context.tables[
                table_name
            ],
            comparison=Comparison(
                {key.source_key: key.target_key for key in row.key_mappings or ()},
                {
                    metric.source_field: metric.target_field
                    for metric in row.metric_mappings
                },
                row.tolerance,
            ),
        )
        for row in enabled_df.toLocalIterator()
    ]
