-- The listed product records of the month in "period".
{{listed}},
requested AS (
    SELECT
        *,
        list_filter(
            list_transform(string_split(request_sids, ','), lambda id: trim(id, {{white_space}})),
            lambda id: id <> ''
        ) AS shops,
        if(coalesce(sid, '') = '' AND len(shops) = 1, shops[1], sid) AS requested_sid,
        coalesce(trim(requested_sid, {{white_space}}), '') = '' AS still_blank,
        if(still_blank AND len(sids) = 1, sids[1]::VARCHAR, requested_sid) AS final_sid
    FROM api_product_rows JOIN period ON start_date = first_day
),
source AS (
    SELECT {'sid': final_sid, 'asin': asin, 'report_date': label} AS k, *
    FROM (
        SELECT *, trim(final_sid, {{white_space}}) AS shop, trim(asin, {{white_space}}) AS item
        FROM requested
    ) AS r
    WHERE EXISTS (
        FROM listed AS l
        WHERE l.shop = r.shop AND listed_asin = item AND list_contains(shops, request_sid)
    )
)
