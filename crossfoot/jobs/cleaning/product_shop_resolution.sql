WITH evidence AS (
    SELECT
        record_id,
        asin,
        trim(asin, {{white_space}}) AS item,
        unnest([1, 2, 3, 4]) AS step,
        unnest(['sid', 'asins', 'sids', 'parent_asins']) AS resolved_by,
        unnest([
            [sid],
            [entry.sid FOR entry IN asins IF trim(entry.asin, {{white_space}}) = item],
            sids::VARCHAR[],
            [entry.sid FOR entry IN parent_asins IF trim(entry.parent_asin, {{white_space}}) = item]
        ]) AS ids
    FROM api_product_rows
),
resolved AS (
    SELECT *, list_distinct(list_filter(ids, lambda id: id <> '')) AS shops
    FROM evidence
    WHERE item NOT IN ('', '-') AND len(shops) = 1
    QUALIFY step = min(step) OVER (PARTITION BY record_id)
)
SELECT record_id, asin, shops[1] AS sid, resolved_by
FROM resolved
WHERE trim(shops[1], {{white_space}}) <> ''
