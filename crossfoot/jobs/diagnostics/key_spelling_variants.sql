WITH {{spellings}}
SELECT
    sid, msku, scope_key, match_key,
    count(*) OVER (PARTITION BY sid, match_key) AS spelling_count,
    source_rows, target_rows
FROM spellings
WHERE sid <> '' AND scope_key <> ''
QUALIFY spelling_count > 1
