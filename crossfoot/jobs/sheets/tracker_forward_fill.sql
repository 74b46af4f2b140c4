WITH {{slots}}
SELECT sheet_id, row_no, team_id, feed, table_name, source_field, target_field, period
FROM slots
WHERE kind = 'tracker'
