WITH cases(case_name, table_name, period_label) AS (
    VALUES
        ('profit', 'wh_settlement', '2026年6月'),
        ('keyword', 'wh_ad_daily', '2026年6月'),
        ('targeting', 'wh_ad_daily', '2026年7月'),
        ('search_term', 'wh_ad_daily', '2026年7月'),
        ('stock', 'wh_stock', 'unknown_period'),
        ('traffic', 'wh_traffic', '2026年7月'),
        ('order', 'wh_order_daily', '2026年6月')
),
results(case_name, source_field, passed, is_exception) AS (
    (
        WITH pulls AS (SELECT DATE '2026-06-01'), {{profit_case}}
        SELECT 'profit', metric, passed, is_exception FROM verdicts
    )
    UNION ALL (WITH {{unpacked_ad_cases}} SELECT report, metric, passed, is_exception FROM verdicts)
    UNION ALL (WITH {{search_term_case}} SELECT report, metric, passed, is_exception FROM verdicts)
    UNION ALL (WITH {{stock_case}} SELECT 'stock', metric, passed, is_exception FROM verdicts)
    UNION ALL (WITH {{traffic_case}} SELECT 'traffic', metric, passed, is_exception FROM verdicts)
    UNION ALL (WITH {{order_case}} SELECT 'order', metric, passed, is_exception FROM verdicts)
)
SELECT
    case_name, table_name, source_field, target_field, period_label,
    count(passed) AS result_count,
    count(*) FILTER (NOT passed) AS failed_count,
    count(*) FILTER (is_exception) AS exception_count
FROM cases
JOIN {{metric_pairs}} USING (table_name)
LEFT JOIN results USING (case_name, source_field)
GROUP BY ALL
