WITH {{answers}}
SELECT
    request_id,
    feed,
    count(*) AS response_count,
    count(*) FILTER (transport_error IS NOT NULL OR record_count IS NULL) AS quarantined_count,
    coalesce(sum(record_count) FILTER (transport_error IS NULL), 0)::BIGINT AS record_count
FROM answers
GROUP BY ALL
