WITH {{spellings}},
usable AS (FROM spellings WHERE sid NOT IN ('', '-') AND scope_key NOT IN ('', '-')),
-- DuckDB counts edits in bytes, so each other character stands in as an unused capital letter.
alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, '' ORDER BY letter), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(match_key, '[^\x00-\x7f]')) AS letter FROM usable)
),
narrow AS (
    SELECT *, translate(match_key, (FROM alphabet), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS text
    FROM usable
)
SELECT
    sid,
    s.msku AS source_msku,
    t.msku AS target_msku,
    levenshtein(s.text, t.text)::INTEGER AS distance,
    count(*) OVER (PARTITION BY sid, s.msku) AS candidate_count
FROM (FROM narrow WHERE target_rows = 0) AS s
JOIN (FROM narrow WHERE source_rows = 0) AS t USING (sid)
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY sid, s.msku ORDER BY distance, t.msku) = 1
