WITH {{answers}}
SELECT
    response_id,
    CASE
        WHEN structured_body IS NOT NULL THEN 'structured'
        WHEN body IS NULL THEN 'none'
        ELSE if(payload IS NULL, 'plain_text', 'json_text')
    END AS origin,
    CASE
        WHEN json_type(payload) IN ('OBJECT', 'ARRAY') THEN lower(json_type(payload))
        WHEN body IS NOT NULL THEN if(payload IS NULL, 'text', 'scalar')
    END AS payload_type,
    CASE json_type(payload)
        WHEN 'OBJECT' THEN list_unique(json_keys(payload))
        WHEN 'ARRAY' THEN json_array_length(payload)
    END::INTEGER AS entry_count,
    body AS payload
FROM decoded
