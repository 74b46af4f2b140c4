-- The directory of the shop records in "shops".
owned AS (
    SELECT coalesce(sid, profile_id) AS shop_key, *
    FROM shops
    WHERE shop_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_key ORDER BY account_id, position) = 1
)
