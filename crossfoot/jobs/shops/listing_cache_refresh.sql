WITH cached AS (
    SELECT request_sid, coalesce(count(*) >= max(declared_total), true) AS complete
    FROM listing_records
    WHERE origin = 'cached'
    GROUP BY ALL
)
SELECT
    record_id,
    request_sid,
    declared_total,
    CASE
        WHEN wanted.sid IS NULL THEN 'untouched'
        WHEN complete IS NULL THEN 'added'
        ELSE if(complete, 'kept', 'replaced')
    END AS action
FROM listing_records
LEFT JOIN cached USING (request_sid)
LEFT JOIN (SELECT DISTINCT sid FROM shop_records) AS wanted ON wanted.sid = request_sid
WHERE origin = if(action IN ('kept', 'untouched'), 'cached', 'fresh')
