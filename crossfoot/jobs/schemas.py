"""Explicit schemas for the tables that are also ingested from files."""

from crossfoot.sources.call_log import CALL_SCHEMA

TABLE_SCHEMAS = {
    "api_responses": CALL_SCHEMA,
    "api_profit_rows": (
        "record_id bigint, request_id bigint, account_id bigint, start_date date, end_date date, "
        "fetched_at timestamp_ntz, sid string, msku string, report_date_month string, "
        "currency_code string, total_sales_amount string, total_sales_quantity string, "
        "promotional_rebates string, gross_profit string"
    ),
    "wh_settlement": (
        "sid bigint, msku string, settlement_date date, settlement_sales_amount decimal(18,2), "
        "settlement_units bigint, settlement_promotion_discount decimal(18,2), "
        "settlement_gross_profit decimal(18,2), loaded_at timestamp_ntz"
    ),
    "wh_traffic": (
        "sid bigint, asin string, report_date date, cate_rank bigint, avg_star double, "
        "reviews_count bigint, sessions_total bigint, sessions_browser bigint, "
        "sessions_mobile bigint, page_views_total bigint, page_views_browser bigint, "
        "page_views_mobile bigint, loaded_at timestamp_ntz"
    ),
}
