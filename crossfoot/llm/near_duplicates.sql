WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_four AS shingle
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    WINDOW next_four AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    )
    QUALIFY place = 1 OR count(*) OVER next_four = 4
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
members AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY ALL)
LEFT JOIN sizes USING (doc_id)
