"""Warehouse rollups and data quality checks that do not depend on API metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.analysis import groups
from crossfoot.analysis import warehouse as checks
from crossfoot.analysis.warehouse import SumRule
from crossfoot.jobs import marketplace as market
from crossfoot.jobs.marketplace import JUNE
from crossfoot.operators import rollups
from crossfoot.operators.scoping import filter_to_shops, with_constant_keys
from crossfoot.plans.periods import Period
from crossfoot.sources.tables import ParquetTables
from crossfoot.storage import resolve_output_folder, write_table

DAILY_ORDERS_SQL = """
    SELECT sid, asin, report_date, order_units, order_sales_amount
    FROM wh_order_daily
    WHERE sid IN :sid_values AND report_date BETWEEN :start_date AND :end_date
"""

SUM_RULES = {
    "wh_traffic": (
        SumRule("sessions", "sessions_total", ("sessions_browser", "sessions_mobile")),
        SumRule(
            "page_views",
            "page_views_total",
            ("page_views_browser", "page_views_mobile"),
        ),
    ),
    "wh_order_daily": (
        SumRule(
            "net_sales",
            "order_net_sales_amount",
            ("order_sales_amount", "order_promotion_discount"),
        ),
        SumRule(
            "ad_cost",
            "ad_cost",
            ("sp_ad_cost", "sb_ad_cost", "sbv_ad_cost", "sd_ad_cost"),
        ),
    ),
    "wh_stock": (
        SumRule(
            "reserved",
            "afn_reserved_quantity",
            (
                "reserved_fc_transfers",
                "reserved_fc_processing",
                "reserved_customerorders",
            ),
        ),
    ),
}
DAY_COLUMNS = {
    "wh_ad_daily": "report_date",
    "wh_settlement": "settlement_date",
    "wh_order_daily": "report_date",
    "wh_traffic": "report_date",
}


def period_totals(
    spark: SparkSession, data_dir: str, period: Period = JUNE
) -> DataFrame:
    """Sum ad metrics per report and authorized shop over a period, keyed by that period."""
    tables = ParquetTables(spark, data_dir)
    ads_df = tables["wh_ad_daily"].filter(period.contains("report_date"))
    totals_df = rollups.totals(ads_df, ["report", "sid"], market.AD_METRICS.values())
    authorized_df = filter_to_shops(totals_df, tables["shop_records"])
    return with_constant_keys(authorized_df, {"report_date": str(period)})


def stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the twelve stock metrics per shop and SKU across all depots."""
    stock_df = ParquetTables(spark, data_dir)["wh_stock"]
    return rollups.totals(
        stock_df, ["sid", "msku", "fnsku"], market.STOCK_METRICS.values()
    )


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the settlements per shop, SKU and calendar month."""
    settlements_df = market.with_month(
        ParquetTables(spark, data_dir)["wh_settlement"], "settlement_date"
    )
    return rollups.totals(
        settlements_df, ["sid", "msku", "report_month"], market.PROFIT_METRICS.values()
    )


def two_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly order metrics per SKU and then per product, counting each product's SKUs."""
    orders_df = market.with_month(
        ParquetTables(spark, data_dir)["wh_order_daily"], "report_date"
    )
    product_keys = ["sid", "asin", "report_month"]
    metrics = market.ORDER_METRICS.values()
    sku_totals_df = rollups.totals(orders_df, [*product_keys, "msku", "fnsku"], metrics)
    with_count_df = sku_totals_df.withColumn("sku_count", F.lit(1))
    return rollups.totals(with_count_df, product_keys, ["sku_count", *metrics])


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest traffic row for each product, with all columns."""
    traffic_df = ParquetTables(spark, data_dir)["wh_traffic"]
    return rollups.latest_per_key(
        traffic_df, ["sid", "asin"], market.TRAFFIC_ORDER_COLUMNS
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by month: latest rank, rating and review count, and total visits."""
    traffic_df = ParquetTables(spark, data_dir)["wh_traffic"].filter(
        F.isnotnull("report_date")
    )
    group_keys = ["sid", "asin", "report_month"]
    monthly_df = market.aggregate_traffic(
        market.with_month(traffic_df, "report_date"), group_keys
    )
    return monthly_df.withColumnRenamed("report_date", "latest_date").drop("loaded_at")


def warehouse_rule_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate sum rules and shop references, write the violations and return a summary."""
    tables = ParquetTables(spark, data_dir)
    tables_to_check = {name: tables[name] for name in SUM_RULES}
    result = checks.check_rules(tables_to_check, SUM_RULES, tables["shop_records"])
    folder = resolve_output_folder(spark, output_dir, "violations")
    for name, violations_df in result.violations.items():
        write_table(violations_df, f"{folder}/{name}")
    return result.summary


def duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ad rows in the warehouse and the excess cost they add."""
    ad_keys = ("campaign_id", "ad_group_id", "keyword_id", "target_id", "search_query")
    ads_df = ParquetTables(spark, data_dir)["wh_ad_daily"]
    duplicates_df = checks.find_duplicate_loads(
        ads_df, ["sid", "report", "report_date", *ad_keys], "cost"
    )
    return duplicates_df.withColumn(
        "excess_cost", F.col("excess").cast("decimal(28,2)")
    ).drop("excess")


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each shop's daily ad data and count the days with traffic in each gap."""
    tables = ParquetTables(spark, data_dir)
    gaps_df = checks.missing_days(tables["wh_ad_daily"], tables["wh_traffic"])
    return gaps_df.withColumnRenamed("witnessed_days", "traffic_days")


def order_settlement_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's daily running balance of units ordered but not yet settled."""
    tables = ParquetTables(spark, data_dir)
    balance_df = checks.compute_running_balance(
        tables["wh_order_daily"].selectExpr(
            "sid", "report_date AS day", "order_units AS units"
        ),
        tables["wh_settlement"].selectExpr(
            "sid", "settlement_date AS day", "settlement_units AS units"
        ),
    )
    return balance_df.selectExpr(
        "sid",
        "day AS balance_date",
        "inflow AS ordered_units",
        "outflow AS settled_units",
        "balance AS open_units",
        "week_change",
    )


def load_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's load lag to determine when a month is safe to reconcile."""
    tables = ParquetTables(spark, data_dir)
    return checks.profile_load_lags(
        {
            name: tables[name].withColumnRenamed(date_column, "day")
            for name, date_column in DAY_COLUMNS.items()
        }
    )


def daily_total_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each shop's daily ad cost."""
    anomalies_df = checks.detect_daily_anomalies(
        ParquetTables(spark, data_dir)["wh_ad_daily"], "cost"
    )
    return anomalies_df.withColumnsRenamed(
        {"total": "daily_cost", "median": "median_cost"}
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs into products by linking those that share an ASIN or FNSKU."""
    orders_df = ParquetTables(spark, data_dir)["wh_order_daily"]
    return groups.group_linked_products(orders_df, "msku", ["asin", "fnsku"])
