"""Jobs that compare two tables as-is, covering each supported output format."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.frames import union_all
from crossfoot.functions.dates import UNKNOWN_PERIOD
from crossfoot.functions.numbers import cast_amounts_to_double
from crossfoot.jobs import marketplace as market
from crossfoot.jobs.marketplace import (
    MONTHLY_ORDERS,
    MONTHLY_PROFIT,
    MONTHLY_SALES,
    TOLERANCE,
)
from crossfoot.operators import compare, summaries
from crossfoot.operators.compare import Comparison, align, reconcile
from crossfoot.plans.recheck import StoredComparison
from crossfoot.sources.tables import ParquetTables
from crossfoot.storage import resolve_output_folder

UNITS_AND_STOCK = Comparison(
    keys=MONTHLY_ORDERS.keys,
    metrics={
        "volume": "order_units",
        "amount": "order_sales_amount",
        "afn_fulfillable_quantity": "afn_fulfillable_quantity",
    },
    tolerance=TOLERANCE,
    metric_keys={"afn_fulfillable_quantity": ["sid", "msku", "fnsku", "report_month"]},
)

_VALUE_COLUMNS = ("source_value", "target_value")


def table_reconciliation(
    spark: SparkSession, data_dir: str, comparison: Comparison = MONTHLY_PROFIT
) -> DataFrame:
    """Reconcile all profit records against all settlements, with a result per key and metric."""
    details_df = _reconcile_profit(spark, data_dir, comparison)
    return market.select_output_columns(
        details_df, *comparison.key_names, extra=("is_exception",)
    )


def wide_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit results in wide format: one row per key with all four metrics."""
    sides = market.load_profit_sides(ParquetTables(spark, data_dir))
    aligned_df = align(*sides, MONTHLY_PROFIT, eager=True)
    return compare.wide_details(aligned_df, MONTHLY_PROFIT, market.PROFIT_LABELS)


def mixed_grain_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile units and sales at product grain and stock at SKU grain in one comparison."""
    details_df = _reconcile_orders(spark, data_dir, UNITS_AND_STOCK)
    return market.select_output_columns(
        details_df, "sid", "asin", "msku", "fnsku", "report_month"
    )


def key_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each (shop, product, month) key exists in the source, the target or both."""
    key_comparison = Comparison(MONTHLY_ORDERS.keys)
    aligned_df = align(
        *market.load_order_sides(ParquetTables(spark, data_dir)), key_comparison
    )
    return compare.key_verdicts(aligned_df, key_comparison)


def grand_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the grand totals of all order metrics as a quick sanity check."""
    totals_comparison = replace(MONTHLY_ORDERS, keys=())
    details_df = _reconcile_orders(spark, data_dir, totals_comparison)
    return market.select_output_columns(details_df, extra=("is_exception",)).drop(
        "presence"
    )


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compared keys, failures, unmatched keys and exceptions per order metric."""
    details_df = _reconcile_orders(spark, data_dir, MONTHLY_ORDERS)
    return summaries.metric_summary(details_df, MONTHLY_ORDERS)


def case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one overall result for profit and one for units and stock at their own grains."""
    tables = ParquetTables(spark, data_dir)
    summary_by_case = {
        "profit": summaries.case_summary(
            *market.load_profit_sides(tables), MONTHLY_PROFIT
        ),
        "units_and_stock": summaries.case_summary(
            *market.load_order_sides(tables), UNITS_AND_STOCK
        ),
    }
    return union_all(
        df.select(F.lit(name).alias("case_name"), "*")
        for name, df in summary_by_case.items()
    )


def top_discrepancies(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Return the top N keys by relative difference for each profit metric."""
    details_df = _reconcile_profit(spark, data_dir, MONTHLY_PROFIT)
    top_df = summaries.get_worst_keys(
        cast_amounts_to_double(details_df), MONTHLY_PROFIT.keys, top_n
    )
    return top_df.select(
        "metric", "place", *MONTHLY_PROFIT.keys, *_VALUE_COLUMNS, "diff_rate", "passed"
    )


def ad_drilldown_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down ad spend discrepancies by campaign, ad group, target and search term."""
    keys = [
        *market.AD_PULL_KEYS,
        "campaign_id",
        "ad_group_id",
        "target_key",
        "search_query",
    ]
    sides = market.load_scoped_ad_sides(ParquetTables(spark, data_dir))
    failed_df = reconcile(
        *sides, Comparison(keys, {"spends": "cost"}, TOLERANCE)
    ).filter("NOT passed")
    return cast_amounts_to_double(failed_df).select(
        *keys, *_VALUE_COLUMNS, "presence", "diff"
    )


def late_load_recheck(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist sales results for on-time loads, then update keys affected by late-arriving rows."""
    profit_df, settlements_df = market.load_profit_sides(ParquetTables(spark, data_dir))
    lag_days = F.datediff(F.col("loaded_at").cast("date"), "settlement_date")
    is_late = F.coalesce(lag_days > 1, F.lit(False))
    stored_comparison = StoredComparison(
        spark, MONTHLY_SALES, resolve_output_folder(spark, output_dir, "verdicts")
    )
    stored_comparison.first_run(profit_df, settlements_df.filter(~is_late))
    updated_df = stored_comparison.apply_late_rows(settlements_df.filter(is_late))
    return cast_amounts_to_double(
        updated_df.select(
            *MONTHLY_SALES.keys,
            "source_value",
            "target_before",
            F.col("target_value").alias("target_after"),
            "late_rows",
            "outcome",
        )
    )


def _reconcile_profit(
    spark: SparkSession, data_dir: str, comparison: Comparison
) -> DataFrame:
    return reconcile(
        *market.load_profit_sides(ParquetTables(spark, data_dir)),
        comparison,
        eager=True,
    )


def _reconcile_orders(
    spark: SparkSession, data_dir: str, comparison: Comparison
) -> DataFrame:
    return reconcile(
        *market.load_order_sides(ParquetTables(spark, data_dir)), comparison, eager=True
    )
