WITH {{answers}},
records AS (
    SELECT
        response_id, unnest(range(record_count)) AS record_no, unnest(records -> '$[*]') AS record
    FROM answers
),
leaves AS (
    WITH RECURSIVE nodes AS (
        SELECT response_id, record_no, NULL::VARCHAR AS field_path, record AS node
        FROM records
        WHERE json_type(record) = 'OBJECT'
        UNION ALL
        SELECT response_id, record_no, concat_ws('.', field_path, name), child
        FROM (
            SELECT *, unnest(json_keys(node)) AS name, unnest(node -> '$.*') AS child
            FROM nodes
            WHERE json_type(node) = 'OBJECT'
        )
    )
    SELECT *, {{json_kind}} AS value_type FROM nodes
)
SELECT
    response_id,
    record_no::INTEGER AS record_no,
    field_path,
    value_type,
    CASE WHEN value_type IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
    CASE value_type
        WHEN 'number' THEN try_cast(node ->> '$' AS DOUBLE)
        WHEN 'array' THEN json_array_length(node)
    END AS number_value
FROM leaves
WHERE value_type <> 'object'
