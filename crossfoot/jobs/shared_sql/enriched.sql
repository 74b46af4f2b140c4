known AS (
    SELECT account_id, profile_id, sid::VARCHAR AS sid
    FROM shop_records
    WHERE profile_id <> ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY account_id, profile_id)
),
only_shops AS (
    SELECT record_id, any_value(known.profile_id) AS profile_id, any_value(known.sid) AS sid
    FROM (SELECT record_id, account_id, unnest(request_profile_ids) AS profile_id FROM ad_records)
    JOIN known USING (account_id, profile_id)
    GROUP BY record_id
    HAVING count(*) = 1
),
matched AS (
    SELECT
        r.*,
        CASE
            WHEN own.profile_id IS NOT NULL THEN 'profile'
            WHEN sole.profile_id IS NOT NULL THEN 'request'
            ELSE 'none'
        END AS matched_by,
        if(own.profile_id IS NOT NULL, own.sid, sole.sid) AS shop_sid,
        coalesce(own.profile_id, sole.profile_id) AS shop_profile
    FROM ad_records AS r
    LEFT JOIN known AS own ON own.account_id = r.account_id AND own.profile_id = r.profile_id
    LEFT JOIN only_shops AS sole ON sole.record_id = r.record_id
),
enriched AS (
    SELECT * REPLACE (
        coalesce(nullif(sid, ''), shop_sid, sid) AS sid,
        coalesce(nullif(profile_id, ''), shop_profile, profile_id) AS profile_id
    )
    FROM matched
)
