"""Jobs that estimate results with sketches and models instead of exact per-key comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.analysis import fits, risk, sketches
from crossfoot.functions.dates import to_month
from crossfoot.jobs import marketplace as market
from crossfoot.jobs.marketplace import MONTHLY_ORDERS, MONTHLY_PROFIT
from crossfoot.operators.compare import align, metric_passes, reconcile
from crossfoot.sources.tables import ParquetTables
from crossfoot.storage import materialize, resolve_output_folder, save_table

MIN_KEYS_PER_SHOP = 5


def approx_key_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly distinct SKU counts per side and their overlap from persisted sketches."""
    tables = ParquetTables(spark, data_dir)
    sketch_dir = resolve_output_folder(spark, output_dir, "sketches")

    def build_and_save_sketches(table: str, date_col: str) -> DataFrame:
        sketches_df = sketches.build_key_sketches(
            tables[table], ["sid", "msku"], to_month(date_col)
        )
        return save_table(sketches_df, f"{sketch_dir}/{table}_keys")

    source_df = build_and_save_sketches("api_profit_rows", "start_date")
    return sketches.estimate_key_overlap(
        source_df, build_and_save_sketches("wh_settlement", "settlement_date")
    )


def approx_diff_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of the differences for each order metric."""
    details_df = reconcile(
        *market.load_order_sides(ParquetTables(spark, data_dir)), MONTHLY_ORDERS
    )
    return sketches.estimate_diff_quantiles(
        details_df, market.TOLERANCE, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_missing_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find warehouse ad targets that are missing from the API data, using only a Bloom filter."""
    key_cols = [*market.AD_PULL_KEYS, "target_key"]
    sides = market.load_ad_sides(ParquetTables(spark, data_dir))
    api_df, warehouse_df = (df.dropna(subset=key_cols) for df in sides)
    filter_dir = resolve_output_folder(spark, output_dir, "key_filter")
    bloom_filter = sketches.KeyBloomFilter.build(
        api_df, market.AD_PULL_KEYS, "target_key", filter_dir
    )
    ad_targets_df = warehouse_df.groupBy(*key_cols).agg(
        F.count("*").alias("row_count"), F.sum("cost").alias("cost")
    )
    return bloom_filter.absent(ad_targets_df, "target_key")


def conversion_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-shop conversion factor (e.g. an exchange rate) between API and warehouse sales."""
    details_df = market.reconcile_sales(ParquetTables(spark, data_dir))
    return fits.estimate_conversion_factors(details_df, MIN_KEYS_PER_SHOP)


def metric_mapping_from_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the mapping from order metrics to warehouse columns using only their values."""
    aligned_df = align(
        *market.load_order_sides(ParquetTables(spark, data_dir)), MONTHLY_ORDERS
    )
    return fits.infer_metric_mapping(aligned_df, MONTHLY_ORDERS)


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_months: Sequence[str] = ("2026-04", "2026-05", "2026-06"),
    scoring_month: str = "2026-07",
) -> DataFrame:
    """Train a sales key failure model and return a new month's risk scores and actual outcomes."""
    details_df = market.reconcile_sales(ParquetTables(spark, data_dir)).filter(
        "source_rows > 0"
    )
    labeled_df = materialize(
        details_df.select(*MONTHLY_PROFIT.keys, "source_value", "source_rows", "passed")
    )
    model_dir = resolve_output_folder(spark, output_dir, "risk_model")
    risk.train_risk_model(
        labeled_df.filter(F.col("report_month").isin(*training_months)),
        "msku",
        model_dir,
    )
    scored_df = risk.score_risk(
        labeled_df.filter(F.col("report_month") == scoring_month), "msku", model_dir
    )
    return scored_df.selectExpr("sid", "msku", "risk", "NOT passed AS failed")


def shop_failure_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster shops by their key failure rate for each profit metric."""
    aligned_df = align(
        *market.load_profit_sides(ParquetTables(spark, data_dir)), MONTHLY_PROFIT
    )
    failure_rates = {
        f"{label}_share": F.count_if(~metric_passes(MONTHLY_PROFIT, metric))
        / F.count("*")
        for metric, label in market.PROFIT_LABELS.items()
    }
    shops_df = (
        aligned_df.filter(F.isnotnull("sid"))
        .groupBy("sid")
        .agg(
            F.count("*").alias("keys"),
            *(rate.alias(name) for name, rate in failure_rates.items()),
        )
        .filter(F.col("keys") >= MIN_KEYS_PER_SHOP)
    )
    return fits.assign_clusters(
        shops_df.drop("keys"), list(failure_rates), num_clusters, seed
    )
