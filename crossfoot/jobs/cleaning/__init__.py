"""Jobs that run each feed's cleaning steps in isolation to show what they keep, change and drop."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.jobs import marketplace as market
from crossfoot.operators import cleaning, directory
from crossfoot.sources.tables import ParquetTables
from crossfoot.storage import resolve_output_folder, save_table

logger = logging.getLogger(__name__)


def ad_shop_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing shop IDs in ad records from the shop directory or a single-shop request."""
    tables = ParquetTables(spark, data_dir)
    enriched_df = directory.fill_shop_ids(tables["api_ad_rows"], tables["shop_records"])
    return enriched_df.select("record_id", "sid", "profile_id", "matched_by")


def ad_rows_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep product ads, drop grand-total rows and fill missing target IDs for search terms."""
    cleaned_df = market.clean_ads(ParquetTables(spark, data_dir)["api_ad_rows"])
    id_cols = ("profile_id", "campaign_id", "keyword_id", "target_id")
    return cleaned_df.select("record_id", "report", *id_cols, "spends")


def product_shop_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each product record's shop from its ID or nested lists; drop ambiguous records."""
    products_df = ParquetTables(spark, data_dir)["api_product_rows"]
    resolved_df = cleaning.resolve_product_shop(
        cleaning.drop_placeholder_keys(products_df, ["asin"])
    )
    return resolved_df.select("record_id", "asin", "sid", "resolved_by")


def placeholder_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition profit records into ``status=clean`` and ``status=rejected``; list invalid keys."""
    required_keys = market.PROFIT_REQUIRED_KEYS
    profit_df = ParquetTables(spark, data_dir)["api_profit_rows"]
    path = resolve_output_folder(spark, output_dir, "profit_records")
    saved_df = save_table(
        cleaning.flag_placeholder_keys(profit_df, required_keys), path, ["status"]
    )
    return saved_df.select("record_id", *required_keys, "status", "bad_keys")


def metric_coercion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert profit metrics from strings to numbers and count unparseable values.

    Records with a numeric overflow are also written to ``oversized``, and a warning is logged.
    """
    metrics = list(market.PROFIT_METRICS)
    coerced_df = cleaning.coerce_metrics(
        ParquetTables(spark, data_dir)["api_profit_rows"], metrics
    )
    path = resolve_output_folder(spark, output_dir, "oversized")
    oversized_df = coerced_df.filter(F.isnotnull("oversized")).select(
        "record_id", "oversized"
    )
    if not save_table(oversized_df, path).isEmpty():
        logger.warning("Some profit metrics are too large to hold; see %s", path)
    return coerced_df.select("record_id", *metrics, "junk_count")


def cleaning_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row retention after cleaning and metric completeness per ad report and month."""
    raw_df = ParquetTables(spark, data_dir)["api_ad_rows"]
    group_cols = ["report", "start_date"]
    return cleaning.cleaning_profile(
        raw_df, market.clean_ads, group_cols, list(market.AD_METRICS)
    )
