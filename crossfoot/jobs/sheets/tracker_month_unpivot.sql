WITH {{slots}}
SELECT
    sheet_id, row_no, result_column, team_id, feed, table_name, source_field, target_field, period
FROM slots
WHERE kind = 'tracker_monthly'
