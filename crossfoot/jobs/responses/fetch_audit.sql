WITH {{delivered}}
SELECT
    request_id, calls, pages, records,
    last_total AS declared_total,
    spent_ms AS elapsed_ms,
    stop_reason,
    stop_reason NOT IN ('deadline', 'failed', 'page_cap')
        AND pages_without_array = 0
        AND coalesce(last_total <= records, true) AS complete
FROM audit
