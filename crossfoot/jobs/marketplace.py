"""Column mappings, loaders and per-feed cleaning rules for the marketplace tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import has_columns
from crossfoot.functions.dates import to_month
from crossfoot.functions.numbers import cast_amounts_to_double
from crossfoot.operators import cleaning, rollups
from crossfoot.operators.compare import Comparison, reconcile
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.requests import Batching
from crossfoot.operators.screens import RowFilter
from crossfoot.plans.periods import Period
from crossfoot.sources.call_log import TRANSPORT_ERRORS, FetchPolicy
from crossfoot.sources.tables import TableResolver
from crossfoot.storage import stage

TOLERANCE = Decimal("0.01")
JUNE = Period.month(2026, 6)
JULY = Period.month(2026, 7)
RUN_TIME = datetime(2026, 8, 31)

# Per-feed metric mappings from API field name to warehouse column name.
PROFIT_METRICS = {
    "total_sales_amount": "settlement_sales_amount",
    "total_sales_quantity": "settlement_units",
    "promotional_rebates": "settlement_promotion_discount",
    "gross_profit": "settlement_gross_profit",
}
AD_METRICS = {
    "spends": "cost",
    "sales_amount": "sales_amount",
    "impressions": "impressions",
    "click_count": "click_count",
    "order_count": "order_count",
    "direct_orders": "same_orders",
    "direct_sales": "same_sales",
    "ad_units": "units",
    "direct_units": "same_units",
}
TRAFFIC_SNAPSHOT_METRICS = {
    "cate_rank": "cate_rank",
    "avg_star": "avg_star",
    "reviews_count": "reviews_count",
}
TRAFFIC_ADDITIVE_METRICS = {
    "sessions_total": "sessions_total",
    "sessions": "sessions_browser",
    "sessions_mobile": "sessions_mobile",
    "page_views_total": "page_views_total",
    "page_views": "page_views_browser",
    "page_views_mobile": "page_views_mobile",
}
ORDER_METRICS = {
    "volume": "order_units",
    "amount": "order_sales_amount",
    "promotion_discount": "order_promotion_discount",
    "net_amount": "order_net_sales_amount",
    "order_items": "order_count",
    "b2b_volume": "b2b_units",
    "b2b_amount": "b2b_sales_amount",
    "gross_profit": "order_gross_profit",
    "return_count": "return_count",
    "impressions": "ad_impressions",
    "click_count": "ad_clicks",
    "spend": "ad_cost",
    "ad_sales_amount": "ad_sales_amount",
    "ad_order_quantity": "ad_order_count",
    "ads_sp_cost": "sp_ad_cost",
    "shared_ads_sb_cost": "sb_ad_cost",
    "shared_ads_sbv_cost": "sbv_ad_cost",
    "ads_sd_cost": "sd_ad_cost",
    "ads_sp_sales": "sp_ad_sales_amount",
    "shared_ads_sb_sales": "sb_ad_sales_amount",
    "shared_ads_sbv_sales": "sbv_ad_sales_amount",
    "ads_sd_sales": "sd_ad_sales_amount",
}
STOCK_METRICS = {
    "total_fulfillable_quantity": "total_fulfillable_quantity",
    "afn_fulfillable_quantity": "afn_fulfillable_quantity",
    "afn_reserved_quantity": "afn_reserved_quantity",
    "reserved_fc_transfers": "reserved_fc_transfers",
    "reserved_fc_processing": "reserved_fc_processing",
    "reserved_customerorders": "reserved_customerorders",
    "afn_unsellable_quantity": "afn_unsellable_quantity",
    "afn_researching_quantity": "afn_researching_quantity",
    "afn_inbound_working_quantity": "afn_inbound_working_quantity",
    "afn_inbound_shipped_quantity": "afn_inbound_shipped_quantity",
    "real_transit_quantity": "afn_erp_real_shipped_quantity",
    "afn_inbound_receiving_quantity": "afn_inbound_receiving_quantity",
}
METRICS_BY_TABLE = {
    "wh_settlement": PROFIT_METRICS,
    "wh_ad_daily": AD_METRICS,
    "wh_traffic": TRAFFIC_SNAPSHOT_METRICS | TRAFFIC_ADDITIVE_METRICS,
    "wh_order_daily": ORDER_METRICS,
    "wh_stock": STOCK_METRICS,
}

# Short profit metric labels for use in generated column names.
PROFIT_LABELS = dict(zip(PROFIT_METRICS, ("amount", "units", "rebates", "profit")))
# A product's latest traffic row is chosen by report date, with load time as the tiebreaker.
TRAFFIC_ORDER_COLUMNS = ("report_date", "loaded_at")
# The retry and timeout policy used for the logged API calls. Profit requests cover an entire
# account, so they have no deadline.
FETCH_POLICY = FetchPolicy(
    retryable=TRANSPORT_ERRORS, feed_deadlines_ms={"profit": None}
)

MONTHLY_PROFIT = Comparison(["sid", "msku", "report_month"], PROFIT_METRICS, TOLERANCE)
MONTHLY_SALES = MONTHLY_PROFIT.only("total_sales_amount")
MONTHLY_ORDERS = Comparison(["sid", "asin", "report_month"], ORDER_METRICS, TOLERANCE)

STOCK_BATCHING = Batching(
    "stock", "single", arguments={"fulfillment_channel_type": "FBA"}
)
AD_PULL_KEYS = ("report", "report_month")
PROFIT_REQUIRED_KEYS = ("sid", "msku", "report_date_month")
VERDICT_COLUMNS = (
    "source_value",
    "target_value",
    "presence",
    "diff",
    "passed",
    "diff_rate",
)


def get_batching_by_feed(period: Period) -> dict[str, Batching]:
    """Return each feed's request batching config for the given period."""
    date_params = {"start_date": period.start, "end_date": period.end}
    ad_params = {"report_date": str(period), "sponsored_type": "sp"}
    configs = (
        Batching(
            "profit", arguments={"startDate": period.start, "endDate": period.end}
        ),
        STOCK_BATCHING,
        Batching(
            "product",
            "list",
            2,
            shop_argument="sids",
            comma_joined=True,
            arguments=date_params,
        ),
        Batching(
            "ads",
            "list",
            3,
            "profile_id",
            shop_argument="profile_ids",
            arguments=ad_params,
        ),
    )
    return {batching.feed: batching for batching in configs}


def with_profit_month(profit_df: DataFrame) -> DataFrame:
    """Add ``report_month`` to profit records by copying ``report_date_month``."""
    return profit_df.withColumn("report_month", F.col("report_date_month"))


def with_month(rows: DataFrame, date_col: str) -> DataFrame:
    """Add a ``report_month`` column derived from ``date_col``."""
    return rows.withColumn("report_month", to_month(date_col))


def load_profit_sides(tables: TableResolver) -> tuple[DataFrame, DataFrame]:
    """Load all profit records and settlements without cleaning or scope filtering."""
    settlements_df = with_month(tables["wh_settlement"], "settlement_date")
    return with_profit_month(tables["api_profit_rows"]), settlements_df


def reconcile_sales(tables: TableResolver) -> DataFrame:
    """Reconcile the sales amounts from ``load_profit_sides`` by shop, SKU and month."""
    return reconcile(*load_profit_sides(tables), MONTHLY_SALES)


def load_order_sides(tables: TableResolver) -> tuple[DataFrame, DataFrame]:
    """Load all product records and daily orders; fill a missing ``sid`` on single-shop records."""
    products_df = cleaning.fill_from_sole_element(
        tables["api_product_rows"], "sid", "sids"
    )
    return with_month(products_df, "start_date"), with_month(
        tables["wh_order_daily"], "report_date"
    )


def load_ad_sides(tables: TableResolver) -> tuple[DataFrame, DataFrame]:
    """Load all API and warehouse ads with ``target_key``: target ID, falling back to keyword ID."""

    def with_join_keys(rows: DataFrame, date_col: str) -> DataFrame:
        keyed_df = with_month(rows, date_col).withColumn(
            "target_key", F.col("target_id")
        )
        return cleaning.fill_key(keyed_df, "target_key", "keyword_id")

    return with_join_keys(tables["api_ad_rows"], "start_date"), with_join_keys(
        tables["wh_ad_daily"], "report_date"
    )


def load_scoped_ad_sides(tables: TableResolver) -> tuple[DataFrame, DataFrame]:
    """Load cleaned API ad records and the warehouse rows for the same reports and months."""
    api_df, warehouse_df = load_ad_sides(tables)
    cleaned_df = clean_ads(api_df)
    scope_df = stage(cleaned_df.select(*AD_PULL_KEYS).distinct())
    return cleaned_df, lookup_join(warehouse_df, scope_df, AD_PULL_KEYS, "left_semi")


def aggregate_traffic(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate traffic per key: latest rank, rating and reviews; total sessions and page views."""
    snapshot_cols = list(TRAFFIC_SNAPSHOT_METRICS.values())
    return rollups.aggregate_states_and_flows(
        rows,
        keys,
        TRAFFIC_ORDER_COLUMNS,
        snapshot_cols,
        TRAFFIC_ADDITIVE_METRICS.values(),
    )


def load_fresh_listings(tables: TableResolver) -> DataFrame:
    """Load listings freshly fetched from the API, excluding cached ones."""
    return tables["listing_records"].filter(F.col("origin") == "fresh")


@RowFilter
def keep_product_ads(rows: DataFrame) -> DataFrame:
    """Keep only sponsored-product ads, since the warehouse stores no other ad types."""
    return cleaning.keep_category.mark(rows, "sponsored_type", "sp")


@RowFilter
def clean_ads(rows: DataFrame) -> DataFrame:
    """Keep product ads, drop grand totals and default search-term target IDs to the keyword ID."""
    rows = cleaning.drop_total_rows.mark(keep_product_ads.mark(rows), "profile_id")
    if not has_columns(rows, "report"):
        return rows
    return cleaning.fill_key(
        rows, "target_id", "keyword_id", F.col("report") == "search_term"
    )


@RowFilter
def clean_profit(rows: DataFrame) -> DataFrame:
    """Drop profit records with a missing shop, SKU or month."""
    return cleaning.drop_placeholder_keys.mark(rows, PROFIT_REQUIRED_KEYS)


def select_output_columns(
    details_df: DataFrame, *leading_cols: str, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Select the job output: ``leading_cols``, the metric, its sums and results, then ``extra``."""
    return cast_amounts_to_double(details_df).select(
        *leading_cols, "metric", *VERDICT_COLUMNS, *extra
    )
