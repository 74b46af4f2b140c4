WITH {{profit_verdicts}}
SELECT
    unnest(a.key),
    a.source_value::TEXT::DOUBLE AS amount_source, a.target_value::TEXT::DOUBLE AS amount_target,
    a.diff::TEXT::DOUBLE AS amount_diff, a.passed AS amount_passed,
    u.source_value::TEXT::DOUBLE AS units_source, u.target_value::TEXT::DOUBLE AS units_target,
    u.diff::TEXT::DOUBLE AS units_diff, u.passed AS units_passed,
    r.source_value::TEXT::DOUBLE AS rebates_source, r.target_value::TEXT::DOUBLE AS rebates_target,
    r.diff::TEXT::DOUBLE AS rebates_diff, r.passed AS rebates_passed,
    p.source_value::TEXT::DOUBLE AS profit_source, p.target_value::TEXT::DOUBLE AS profit_target,
    p.diff::TEXT::DOUBLE AS profit_diff, p.passed AS profit_passed,
    if(a.passed AND u.passed AND r.passed AND p.passed, 'pass', 'fail') AS row_status
FROM (FROM judged WHERE metric = 'total_sales_amount') AS a
JOIN (FROM judged WHERE metric = 'total_sales_quantity') AS u ON a.key IS NOT DISTINCT FROM u.key
JOIN (FROM judged WHERE metric = 'promotional_rebates') AS r ON a.key IS NOT DISTINCT FROM r.key
JOIN (FROM judged WHERE metric = 'gross_profit') AS p ON a.key IS NOT DISTINCT FROM p.key
