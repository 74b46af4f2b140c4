WITH {{answers}},
records AS (
    SELECT feed, record, count(*) OVER (PARTITION BY feed) AS feed_records
    FROM (SELECT feed, unnest(records -> '$[*]') AS record FROM answers)
    WHERE json_type(record) = 'OBJECT'
),
fields AS (
    SELECT *, {{json_kind}} AS kind
    FROM (
        SELECT *, unnest(json_keys(record)) AS field_name, unnest(record -> '$.*') AS node
        FROM records
    )
)
SELECT
    feed,
    field_name,
    count(*) FILTER (kind = 'string') AS string_count,
    count(*) FILTER (kind = 'number') AS number_count,
    count(*) FILTER (kind = 'boolean') AS boolean_count,
    count(*) FILTER (kind IN ('array', 'object')) AS nested_count,
    count(*) FILTER (kind = 'null') AS null_count,
    max(feed_records) - count(*) AS absent_count,
    sign(string_count) + sign(number_count) + sign(boolean_count) + sign(nested_count) > 1 AS mixed
FROM fields
GROUP BY feed, field_name
