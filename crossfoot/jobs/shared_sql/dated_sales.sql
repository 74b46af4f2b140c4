{{profit_verdicts}},
dated AS (
    SELECT *, try_cast(report_month || '-01' AS DATE) AS month
    FROM sales
    WHERE regexp_full_match(report_month, '[0-9]{4}-(0[1-9]|1[0-2])')
)
