WITH {{profit_verdicts}}
SELECT sid, msku, report_month, {{sums}}, presence, diff::TEXT::DOUBLE AS diff
FROM sales
WHERE NOT passed
