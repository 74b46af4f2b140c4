conformed AS (
    SELECT
        record_id,
        account_id,
        coalesce(sid, store_id)::VARCHAR AS sid,
        nullif(profile_id, '') AS profile_id,
        coalesce(nullif(shop_name, ''), nullif(alias, '')) AS shop_name,
        coalesce(nullif(country, ''), nullif(country_code, '')) AS country
    FROM shop_records
),
owned AS (
    SELECT
        *,
        coalesce(sid, profile_id) AS shop_key,
        count(DISTINCT account_id) OVER (PARTITION BY shop_key) AS account_count
    FROM conformed
    WHERE shop_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_key ORDER BY account_id, record_id) = 1
)
