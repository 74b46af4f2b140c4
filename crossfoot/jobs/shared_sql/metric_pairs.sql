(VALUES
    ('wh_settlement', 'total_sales_amount', 'settlement_sales_amount'),
    ('wh_settlement', 'total_sales_quantity', 'settlement_units'),
    ('wh_settlement', 'promotional_rebates', 'settlement_promotion_discount'),
    ('wh_settlement', 'gross_profit', 'settlement_gross_profit'),
    ('wh_ad_daily', 'spends', 'cost'),
    ('wh_ad_daily', 'sales_amount', 'sales_amount'),
    ('wh_ad_daily', 'impressions', 'impressions'),
    ('wh_ad_daily', 'click_count', 'click_count'),
    ('wh_ad_daily', 'order_count', 'order_count'),
    ('wh_ad_daily', 'direct_orders', 'same_orders'),
    ('wh_ad_daily', 'direct_sales', 'same_sales'),
    ('wh_ad_daily', 'ad_units', 'units'),
    ('wh_ad_daily', 'direct_units', 'same_units'),
    ('wh_traffic', 'cate_rank', 'cate_rank'),
    ('wh_traffic', 'avg_star', 'avg_star'),
    ('wh_traffic', 'reviews_count', 'reviews_count'),
    ('wh_traffic', 'sessions_total', 'sessions_total'),
    ('wh_traffic', 'sessions', 'sessions_browser'),
    ('wh_traffic', 'sessions_mobile', 'sessions_mobile'),
    ('wh_traffic', 'page_views_total', 'page_views_total'),
    ('wh_traffic', 'page_views', 'page_views_browser'),
    ('wh_traffic', 'page_views_mobile', 'page_views_mobile'),
    ('wh_order_daily', 'volume', 'order_units'),
    ('wh_order_daily', 'amount', 'order_sales_amount'),
    ('wh_order_daily', 'promotion_discount', 'order_promotion_discount'),
    ('wh_order_daily', 'net_amount', 'order_net_sales_amount'),
    ('wh_order_daily', 'order_items', 'order_count'),
    ('wh_order_daily', 'b2b_volume', 'b2b_units'),
    ('wh_order_daily', 'b2b_amount', 'b2b_sales_amount'),
    ('wh_order_daily', 'gross_profit', 'order_gross_profit'),
    ('wh_order_daily', 'return_count', 'return_count'),
    ('wh_order_daily', 'impressions', 'ad_impressions'),
    ('wh_order_daily', 'click_count', 'ad_clicks'),
    ('wh_order_daily', 'spend', 'ad_cost'),
    ('wh_order_daily', 'ad_sales_amount', 'ad_sales_amount'),
    ('wh_order_daily', 'ad_order_quantity', 'ad_order_count'),
    ('wh_order_daily', 'ads_sp_cost', 'sp_ad_cost'),
    ('wh_order_daily', 'shared_ads_sb_cost', 'sb_ad_cost'),
    ('wh_order_daily', 'shared_ads_sbv_cost', 'sbv_ad_cost'),
    ('wh_order_daily', 'ads_sd_cost', 'sd_ad_cost'),
    ('wh_order_daily', 'ads_sp_sales', 'sp_ad_sales_amount'),
    ('wh_order_daily', 'shared_ads_sb_sales', 'sb_ad_sales_amount'),
    ('wh_order_daily', 'shared_ads_sbv_sales', 'sbv_ad_sales_amount'),
    ('wh_order_daily', 'ads_sd_sales', 'sd_ad_sales_amount'),
    ('wh_stock', 'total_fulfillable_quantity', 'total_fulfillable_quantity'),
    ('wh_stock', 'afn_fulfillable_quantity', 'afn_fulfillable_quantity'),
    ('wh_stock', 'afn_reserved_quantity', 'afn_reserved_quantity'),
    ('wh_stock', 'reserved_fc_transfers', 'reserved_fc_transfers'),
    ('wh_stock', 'reserved_fc_processing', 'reserved_fc_processing'),
    ('wh_stock', 'reserved_customerorders', 'reserved_customerorders'),
    ('wh_stock', 'afn_unsellable_quantity', 'afn_unsellable_quantity'),
    ('wh_stock', 'afn_researching_quantity', 'afn_researching_quantity'),
    ('wh_stock', 'afn_inbound_working_quantity', 'afn_inbound_working_quantity'),
    ('wh_stock', 'afn_inbound_shipped_quantity', 'afn_inbound_shipped_quantity'),
    ('wh_stock', 'real_transit_quantity', 'afn_erp_real_shipped_quantity'),
    ('wh_stock', 'afn_inbound_receiving_quantity', 'afn_inbound_receiving_quantity')
) AS metric_pairs(table_name, source_field, target_field)
