WITH {{typed_logs}}
SELECT sheet_id AS run_id, * EXCLUDE (sheet_id, saved_at) FROM typed_logs
