decoded AS (
    SELECT DISTINCT
        *,
        coalesce(structured_body, text_body) AS body,
        CASE WHEN json_valid(body) THEN body END::JSON AS payload
    FROM api_responses
),
envelopes AS (
    WITH RECURSIVE nodes AS (
        SELECT response_id, '' AS path, payload AS node, NULL::BIGINT AS outer_total FROM decoded
        UNION ALL
        SELECT response_id, path || step, node -> name, {{own_total}}
        FROM (
            SELECT
                *,
                unnest(['data', 'rows', 'list', 'items', 'records']) AS name,
                unnest(['1', '2', '3', '4', '5']) AS step
            FROM nodes
            WHERE json_type(node) = 'OBJECT'
        )
        WHERE json_type(node -> name) IN ('OBJECT', 'ARRAY')
    ),
    visited AS (
        SELECT
            *,
            json_type(node) = 'ARRAY' AS is_array,
            if(is_array, outer_total, {{own_total}}) AS total
        FROM nodes
    )
    SELECT
        response_id,
        arg_min(node, path) FILTER (is_array) AS records,
        arg_min(total, path || '9') FILTER (total IS NOT NULL) AS declared_total
    FROM visited
    GROUP BY response_id
),
answers AS (
    SELECT
        *,
        json_array_length(records)::BIGINT AS record_count,
        coalesce(
            json_type(payload) = 'OBJECT' AND (
                (payload -> 'success')::VARCHAR = 'false'
                OR (payload ->> 'data') IS NULL AND (
                    json_type(payload -> 'error_details') IN ('ARRAY', 'OBJECT', 'VARCHAR')
                        AND (payload -> 'error_details')::VARCHAR NOT IN ('[]', '{}', '""')
                    OR (payload -> 'code')::VARCHAR NOT IN ('null', '1', '"1"')
                )
            ),
            false
        ) AS is_error
    FROM decoded JOIN envelopes USING (response_id)
)
