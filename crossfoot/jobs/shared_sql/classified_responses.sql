WITH {{answers}}
SELECT
    response_id,
    CASE
        WHEN transport_error IS NOT NULL THEN 'transport'
        WHEN NOT is_error THEN 'ok'
        WHEN regexp_matches(
            coalesce(nullif(payload ->> 'msg', ''), payload ->> 'message'), '(?i)服务器繁忙|server busy'
        ) THEN 'transient'
        ELSE 'permanent'
    END AS status,
    CASE WHEN transport_error IS NULL AND is_error THEN coalesce(stated, '') END AS diagnostic
FROM (
    SELECT
        *,
        list_aggregate(
            list_transform(
                ['code', 'message', 'msg', 'traceId', 'request_id', 'error_details'],
                lambda name: name || '=' || nullif(
                    if(
                        json_type(payload, name) = 'ARRAY',
                        list_aggregate(json_extract(payload, name) ->> '$[*]', 'string_agg', '; '),
                        payload ->> name
                    ),
                    ''
                )
            ),
            'string_agg',
            ', '
        ) AS stated
    FROM answers
)
