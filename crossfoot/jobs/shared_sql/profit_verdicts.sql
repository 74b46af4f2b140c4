pairs AS (FROM {{metric_pairs}} WHERE table_name = 'wh_settlement'),
source AS (SELECT {{profit_key}} AS k, * FROM api_profit_rows),
target AS (SELECT {{settlement_key}} AS k, * FROM wh_settlement),
{{verdicts}},
sales AS (FROM verdicts WHERE metric = 'total_sales_amount')
