WITH {{owned_shops}},
ids AS (
    SELECT
        account_id,
        record_id,
        unnest(['stock', 'product', 'ads']) AS feed,
        unnest([sid, sid, profile_id]) AS id,
        unnest([1, 2, 3]) AS size
    FROM owned
),
batched AS (
    SELECT
        *,
        (row_number() OVER (PARTITION BY feed, account_id ORDER BY record_id) - 1) // size AS batch
    FROM ids
    WHERE id IS NOT NULL
)
SELECT
    feed,
    account_id,
    (batch + 1)::INTEGER AS batch_no,
    string_agg(id, ',' ORDER BY record_id) AS shop_ids,
    count(*)::INTEGER AS id_count
FROM batched
GROUP BY ALL
UNION ALL
SELECT DISTINCT 'profit', account_id, 1, NULL, 0 FROM owned
