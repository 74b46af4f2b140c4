"""Diagnostic jobs that locate reconciliation failures and identify their likely root causes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.analysis import discrepancies, keys, search
from crossfoot.functions.numbers import cast_amounts_to_double
from crossfoot.functions.text import as_text, first_non_empty
from crossfoot.jobs import marketplace as market
from crossfoot.jobs.marketplace import MONTHLY_ORDERS, MONTHLY_PROFIT, TOLERANCE
from crossfoot.operators.compare import Comparison, reconcile
from crossfoot.operators.joins import lookup_join
from crossfoot.sources.tables import ParquetTables

_PRODUCT_KEYS = ("sid", "msku")


def discrepancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales differences by country, shop and month, with subtotals and a grand total."""
    tables = ParquetTables(spark, data_dir)
    country = F.upper(F.min_by(first_non_empty("country", "country_code"), "record_id"))
    grouped_shops = tables["shop_records"].groupBy(as_text("sid").alias("sid"))
    countries_df = grouped_shops.agg(country.alias("country"))
    monthly_df = discrepancies.aggregate_differences(
        market.reconcile_sales(tables), ["sid", "report_month"]
    )
    levels = {"country": "country", "shop": "sid", "month": "report_month"}
    return cast_amounts_to_double(
        discrepancies.roll_up(lookup_join(monthly_df, countries_df, ["sid"]), levels)
    )


def discrepancy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that fail sales reconciliation in consecutive months."""
    details_df = market.reconcile_sales(ParquetTables(spark, data_dir))
    return cast_amounts_to_double(
        discrepancies.find_failure_streaks(details_df, _PRODUCT_KEYS, "report_month")
    )


def discrepancy_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each profit failure by likely cause, such as a sign flip or a duplicate load."""
    profit_df, settlements_df = market.load_profit_sides(ParquetTables(spark, data_dir))
    details_df = reconcile(profit_df, settlements_df, MONTHLY_PROFIT)
    classified_df = discrepancies.classify_failure_causes(
        details_df, settlements_df, MONTHLY_PROFIT
    )
    output_cols = (
        *MONTHLY_PROFIT.keys,
        "metric",
        "source_value",
        "target_value",
        "cause",
    )
    return cast_amounts_to_double(classified_df.select(*output_cols))


def discrepancy_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top products that account for 80% of each month's sales difference."""
    details_df = market.reconcile_sales(ParquetTables(spark, data_dir))
    return cast_amounts_to_double(
        discrepancies.find_pareto_contributors(
            details_df, "report_month", _PRODUCT_KEYS, TOLERANCE
        )
    )


def tolerance_sweep(
    spark: SparkSession,
    data_dir: str,
    tolerances_cents: Sequence[int] = (0, 1, 5, 100, 1000, 10000),
) -> DataFrame:
    """Count the keys that would fail at each tolerance, per order metric."""
    details_df = reconcile(
        *market.load_order_sides(ParquetTables(spark, data_dir)), MONTHLY_ORDERS
    )
    return discrepancies.count_failures_by_tolerance(
        details_df, MONTHLY_ORDERS, tolerances_cents
    )


def month_boundary_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsetting sales differences in adjacent months."""
    details_df = market.reconcile_sales(ParquetTables(spark, data_dir))
    shifts_df = discrepancies.find_boundary_shifts(
        details_df, _PRODUCT_KEYS, "report_month", TOLERANCE
    )
    return cast_amounts_to_double(shifts_df)


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs with multiple spellings across the source and target."""
    spellings_df = keys.find_spelling_variants(
        *market.load_profit_sides(ParquetTables(spark, data_dir)), "msku"
    )
    count_cols = ("spelling_count", "source_rows", "target_rows")
    return spellings_df.select(*_PRODUCT_KEYS, "scope_key", "match_key", *count_cols)


def near_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match API-only SKUs to warehouse-only SKUs to find likely misspellings."""
    return keys.find_fuzzy_matches(
        *market.load_profit_sides(ParquetTables(spark, data_dir)), "msku"
    )


def fingerprint_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target fingerprints per shop and month to detect unit count mismatches."""
    profit_df, settlements_df = market.load_profit_sides(ParquetTables(spark, data_dir))
    group_cols = ["sid", "report_month"]
    return keys.compare_fingerprints(
        keys.compute_fingerprints(
            profit_df, group_cols, "msku", ["total_sales_quantity"]
        ),
        keys.compute_fingerprints(
            settlements_df, group_cols, "msku", ["settlement_units"]
        ),
    )


def failure_cover(
    spark: SparkSession, data_dir: str, max_slices: int = 10
) -> DataFrame:
    """Find a small set of slices that covers most profit failures.

    A slice is an entire shop, or one metric, month or SKU within a shop.
    """
    details_df = reconcile(
        *market.load_profit_sides(ParquetTables(spark, data_dir)), MONTHLY_PROFIT
    )
    dimensions = {"metric": "metric", "month": "report_month", "msku": "msku"}
    return search.find_failure_slices(details_df, dimensions, max_slices)


def grain_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the ad keys for the grain that isolates spend differences to the fewest rows."""
    optional_keys = ["sid", "campaign_id", "ad_group_id", "target_key", "search_query"]
    comparison = Comparison(
        [*market.AD_PULL_KEYS, *optional_keys], {"spends": "cost"}, TOLERANCE
    )
    details_df = reconcile(
        *market.load_scoped_ad_sides(ParquetTables(spark, data_dir)), comparison
    )
    return search.search_grains(details_df, comparison, market.AD_PULL_KEYS)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of sales keys, stratified by month and outcome, with weights."""
    details_df = market.reconcile_sales(ParquetTables(spark, data_dir))
    key_cols = list(MONTHLY_PROFIT.keys)
    sample_df = discrepancies.draw_stratified_sample(
        details_df, key_cols, ["report_month"], size, seed
    )
    return cast_amounts_to_double(sample_df)
