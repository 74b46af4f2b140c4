WITH {{first_arguments}},
given AS (
    SELECT request_id, argument_name, json_extract(arguments, argument_name) AS value
    FROM (SELECT *, unnest(['sid', 'sids', 'profile_ids']) AS argument_name FROM requests)
),
texts AS (
    SELECT
        *,
        CASE
            WHEN json_type(value) = 'ARRAY' THEN list_transform(
                list_filter(value::JSON[], lambda item: json_type(item) NOT IN ('ARRAY', 'OBJECT')),
                lambda item: item ->> '$'
            )
            WHEN json_type(value) NOT IN ('OBJECT', 'BOOLEAN') THEN string_split(value ->> '$', ',')
        END AS pieces,
        list_filter(
            list_transform(pieces, lambda piece: trim(piece, {{white_space}})), lambda id: id <> ''
        ) AS ids
    FROM given
),
numbered AS (
    SELECT
        request_id,
        argument_name,
        generate_subscripts(ids, 1)::INTEGER AS id_no,
        unnest(ids) AS shop_id
    FROM texts
)
SELECT *, id_no > min(id_no) OVER (PARTITION BY request_id, argument_name, shop_id) AS repeated
FROM numbered
