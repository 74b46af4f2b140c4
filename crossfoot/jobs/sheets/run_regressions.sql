WITH {{typed_logs}},
runs AS (
    SELECT *, (team_id, feed, table_name, source_field, target_field) AS named
    FROM typed_logs
    WHERE result_count > 0 AND exception_count IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY named, sheet_id)
),
paired AS (
    SELECT *, lag(runs) OVER (PARTITION BY named ORDER BY saved_at, sheet_id) AS was FROM runs
)
SELECT
    sheet_id, row_no, team_id, feed, table_name, source_field, target_field,
    exception_count / result_count AS exception_share,
    was.sheet_id AS previous_sheet_id,
    was.exception_count / was.result_count AS previous_share
FROM paired
WHERE 20 * exception_count::HUGEINT * was.result_count
    - 20 * was.exception_count::HUGEINT * result_count
    > result_count::HUGEINT * was.result_count
