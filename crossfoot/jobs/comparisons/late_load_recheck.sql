WITH pairs(source_field, target_field) AS (
    VALUES ('total_sales_amount', 'settlement_sales_amount')
),
source AS (SELECT {{profit_key}} AS k, * FROM api_profit_rows),
loads AS (
    SELECT
        {{settlement_key}} AS k, *, coalesce(loaded_at::DATE - settlement_date > 1, false) AS late
    FROM wh_settlement
),
first_run AS (WITH target AS (FROM loads WHERE NOT late), {{verdicts}} FROM judged),
full_run AS (WITH target AS (FROM loads), {{verdicts}} FROM judged)
SELECT
    k.*,
    now.source_value::TEXT::DOUBLE AS source_value,
    was.target_value::TEXT::DOUBLE AS target_before,
    now.target_value::TEXT::DOUBLE AS target_after,
    late_rows,
    CASE
        WHEN was.metric IS NULL THEN 'new'
        WHEN was.passed THEN if(now.passed, 'still_passing', 'broken')
        ELSE if(now.passed, 'healed', 'still_failing')
    END AS outcome
FROM (SELECT k, count(*) AS late_rows FROM loads WHERE late GROUP BY k) AS touched
JOIN full_run AS now ON now.key IS NOT DISTINCT FROM k
LEFT JOIN first_run AS was ON was.key IS NOT DISTINCT FROM k
