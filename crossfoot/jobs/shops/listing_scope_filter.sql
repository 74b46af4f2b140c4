WITH {{listed}}, {{owners}},
records AS (
    SELECT
        'product' AS feed,
        record_id,
        account_id,
        coalesce(nullif(trim(sid, {{white_space}}), ''), if(len(sids) = 1, sids[1]::VARCHAR, NULL))
            AS sid,
        trim(asin, {{white_space}}) AS item,
        list_filter(
            list_transform(string_split(request_sids, ','), lambda id: trim(id, {{white_space}})),
            lambda id: id <> ''
        ) AS shops
    FROM api_product_rows
    UNION ALL
    SELECT
        'profit', record_id, account_id, trim(sid, {{white_space}}), trim(msku, {{white_space}}), []
    FROM api_profit_rows
),
items AS (
    SELECT
        listed.shop AS sid,
        request_sid,
        owner,
        unnest(['product', 'profit']) AS feed,
        unnest([listed_asin, listed_msku]) AS item
    FROM listed LEFT JOIN owners ON owners.shop = request_sid
)
SELECT DISTINCT feed, record_id, sid, item
FROM records JOIN items USING (feed, sid, item)
WHERE if(len(shops) > 0, list_contains(shops, request_sid), owner = account_id)
