WITH pairs AS (FROM {{metric_pairs}} WHERE table_name = 'wh_order_daily'),
source AS (SELECT {'everything': true} AS k, * FROM api_product_rows),
target AS (SELECT {'everything': true} AS k, * FROM wh_order_daily),
{{verdicts}}
SELECT metric, {{sums}}, diff::TEXT::DOUBLE AS diff, passed, diff_rate, is_exception FROM verdicts
