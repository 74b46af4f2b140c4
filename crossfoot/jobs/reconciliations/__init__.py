"""End-to-end reconciliation jobs, from API records to saved reports."""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from crossfoot.frames import create_literal_df, union_all
from crossfoot.functions.dates import to_month
from crossfoot.functions.numbers import cast_amounts_to_double
from crossfoot.functions.text import scope_key, remove_whitespace
from crossfoot.jobs import marketplace as market
from crossfoot.jobs.marketplace import JULY, JUNE, MONTHLY_PROFIT, RUN_TIME, TOLERANCE
from crossfoot.jobs.schemas import TABLE_SCHEMAS
from crossfoot.operators import rollups
from crossfoot.operators.compare import align, key_verdicts, reconcile
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.summaries import metric_summary, summarize_verdicts
from crossfoot.operators.trackers import SLOT_ADDRESS
from crossfoot.plans.backfill import backfill, collect_run_months
from crossfoot.plans.cases import (
    Case,
    CaseContext,
    CleanerRegistry,
    prepare_sides,
    run_case,
)
from crossfoot.plans.periods import Period
from crossfoot.plans.suite import get_run_folder, run_suite
from crossfoot.sources.files import load_files, export_files
from crossfoot.sources.tables import ParquetTables
from crossfoot.storage import new_shared_path, resolve_output_folder


def single_account_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile profit per API account without using the shop directory or listings.

    A shop shared by multiple accounts is reconciled under each of them. Settlements are aggregated
    before the join to accounts, so only their monthly totals are duplicated.
    """
    tables = ParquetTables(spark, data_dir)
    profit_df, settlements_df = market.load_profit_sides(tables)
    source_df = market.clean_profit(profit_df)
    join_keys = {name: scope_key(name) for name in ("sid", "msku")}
    account_products_df = (
        source_df.withColumns(join_keys).select("account_id", *join_keys).distinct()
    )
    monthly_df = rollups.totals(
        settlements_df, list(MONTHLY_PROFIT.keys), market.PROFIT_METRICS.values()
    )
    account_comparison = replace(
        MONTHLY_PROFIT, keys=["account_id", *MONTHLY_PROFIT.keys]
    )
    aligned_df = align(
        source_df,
        lookup_join(monthly_df, account_products_df, join_keys, "inner"),
        account_comparison,
    )
    verdicts_df = key_verdicts(aligned_df, account_comparison).withColumn(
        "account_id", F.col("account_id").cast("long")
    )
    return summarize_verdicts(verdicts_df, profit_df.select("account_id"))


def custom_cleaner_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all profit metrics using a registered cleaner that normalizes SKUs."""
    tables = ParquetTables(spark, data_dir)
    profit_df, settlements_df = market.load_profit_sides(tables)
    case = Case(
        name="profit_all_months",
        feed="profit",
        table="wh_settlement",
        source=lambda _: profit_df,
        target=lambda _: settlements_df,
        cleaner=market.clean_profit,
        comparison=MONTHLY_PROFIT,
    )
    cleaners = CleanerRegistry()
    cleaners.register("profit", "wh_settlement", _normalize_skus)
    sides = prepare_sides(
        case, CaseContext(tables, None, new_shared_path(spark, case.name)), cleaners
    )
    return market.select_output_columns(
        reconcile(sides.source, sides.target, MONTHLY_PROFIT), *MONTHLY_PROFIT.keys
    )


def _normalize_skus(rows: DataFrame) -> DataFrame:
    """Uppercase ASCII letters in SKUs, remove separators and drop rows left with an empty SKU."""
    lowercase = string.ascii_lowercase
    uppercase = string.ascii_uppercase
    normalized_sku = F.translate(remove_whitespace("msku"), lowercase + "-_", uppercase)
    return rows.withColumn("msku", normalized_sku).filter(F.col("msku") != "")


def _run_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None, case: Case
) -> DataFrame:
    reports_dir = resolve_output_folder(spark, output_dir, "reports")
    result = run_case(case, ParquetTables(spark, data_dir), reports_dir)
    return market.select_output_columns(result.reports, *case.comparison.key_names)


def _filter_months(rows: DataFrame, date_col: str, months: Sequence[str]) -> DataFrame:
    """Filter to ``months`` and add ``run_month``. The date range filter enables file skipping."""
    if months:
        first_month, last_month = (
            F.lit(f"{month}-01").cast("date") for month in (min(months), max(months))
        )
        rows = rows.filter(F.col(date_col).between(first_month, F.last_day(last_month)))
    return rows.withColumn("run_month", to_month(date_col)).filter(
        F.col("run_month").isin(list(months))
    )
