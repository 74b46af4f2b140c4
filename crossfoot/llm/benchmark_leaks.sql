WITH texts AS (
    SELECT
        *,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(coalesce(lowered, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        row_number() OVER () AS text_no
    FROM (
        SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
        UNION ALL
        SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
    )
),
places AS (
    SELECT *, list(word) OVER next_ten AS ahead
    FROM (
        SELECT
            text_no, doc_id, item_id, is_item,
            least(len(words), 10) AS own_width,
            generate_subscripts(words, 1) AS place,
            unnest(words) AS word
        FROM texts
    )
    WINDOW next_ten AS (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    )
),
item_windows AS (
    SELECT item_id, own_width AS width, array_to_string(ahead, ' ') AS spelt
    FROM places
    WHERE is_item AND len(ahead) = own_width
),
document_windows AS (
    SELECT doc_id, place, array_to_string(ahead[:width], ' ') AS spelt
    FROM places, (SELECT DISTINCT width FROM item_windows)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM document_windows
    JOIN item_windows USING (spelt), unnest(range(place, place + width)) AS covered(word)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
