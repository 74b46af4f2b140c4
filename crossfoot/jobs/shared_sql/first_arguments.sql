first_arguments AS (
    SELECT request_id, arg_min(arguments, response_id) AS text FROM api_responses GROUP BY ALL
),
requests AS (
    SELECT request_id, CASE WHEN json_valid(text) THEN text END::JSON AS arguments
    FROM first_arguments
)
