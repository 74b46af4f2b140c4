listed AS (
    SELECT
        request_sid::VARCHAR AS request_sid,
        coalesce(sid, store_id, request_sid)::VARCHAR AS shop,
        trim(coalesce(nullif(msku, ''), nullif(seller_sku, ''), local_sku), {{white_space}}) AS sku,
        trim(coalesce(nullif(asin, ''), amz_product_id), {{white_space}}) AS product,
        if(sku IN ('', '-'), NULL, sku) AS listed_msku,
        if(product IN ('', '-'), NULL, product) AS listed_asin
    FROM listing_records
    WHERE origin = 'fresh'
)
