WITH {{slots}},
results AS (
    SELECT *, period_label AS text, {{month_in_text}} AS period FROM ({{suite_log}})
)
SELECT
    case_name,
    results.source_field,
    team_id,
    results.target_field,
    results.period,
    result_count,
    exception_count,
    cell IS NOT NULL AS matched,
    sheet_id AS tracker_sheet_id,
    cell AS tracker_cell,
    CASE WHEN cell IS NOT NULL THEN concat_ws(
        chr(10),
        '查询时间：2026.08.31',
        '查询结果数量：' || result_count,
        '异常数量：' || exception_count,
        concat_ws('_', case_name, results.target_field, period_label)
    ) END AS result_text
FROM results
LEFT JOIN slots
    ON feed = if(case_name IN ('traffic', 'order'), 'product', case_name)
    AND slots.table_name = 'mart.' || results.table_name
    AND slots.source_field = results.source_field
    AND slots.target_field = results.target_field
    AND (results.period IS NULL OR results.period = slots.period)
QUALIFY row_number() OVER (
    PARTITION BY case_name, results.source_field, team_id ORDER BY sheet_id, row_no, column_no
) = 1
