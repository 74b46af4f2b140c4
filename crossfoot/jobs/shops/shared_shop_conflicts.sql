WITH amounts AS (
    SELECT
        trim(sid, {{white_space}}) AS shop,
        trim(report_date_month, {{white_space}}) AS report_month,
        account_id,
        sum(coalesce({{number}}, 0)) AS amount
    FROM (SELECT *, total_sales_amount AS raw FROM api_profit_rows)
    WHERE shop NOT IN ('', '-') AND report_month NOT IN ('', '-')
    GROUP BY ALL
)
SELECT
    shop AS sid,
    report_month,
    count(*) AS account_count,
    min(account_id) AS first_account_id,
    min(amount)::TEXT::DOUBLE AS min_amount,
    max(amount)::TEXT::DOUBLE AS max_amount,
    max(amount) - min(amount) > 0.01 AS conflict,
    (sum(amount) - arg_min(amount, account_id))::TEXT::DOUBLE AS overcount
FROM amounts
GROUP BY shop, report_month
HAVING count(*) > 1
