WITH pulls AS (SELECT DISTINCT start_date FROM api_profit_rows), {{profit_case}},
expected AS (
    SELECT DISTINCT
        strftime(start_date, '%Y-%m') AS run_month,
        unnest((SELECT list(source_field) FROM pairs)) AS metric
    FROM pulls
)
SELECT run_month, metric, {{verdict_counts}}, count(*) FILTER (is_exception) AS exception_keys
FROM expected LEFT JOIN verdicts USING (run_month, metric)
GROUP BY ALL
