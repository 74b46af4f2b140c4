WITH RECURSIVE links AS (
    SELECT DISTINCT a.account_id AS here, b.account_id AS there
    FROM shop_records AS a JOIN shop_records AS b USING (sid)
),
reach AS (
    SELECT account_id, account_id AS reached FROM shop_records
    UNION
    SELECT account_id, there FROM reach JOIN links ON here = reached
)
SELECT
    reach.account_id,
    min(reached) AS group_id,
    count(DISTINCT reached) AS account_count,
    count(DISTINCT sid) AS shop_count
FROM reach JOIN shop_records ON shop_records.account_id = reached
GROUP BY ALL
