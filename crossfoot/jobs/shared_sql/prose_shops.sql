prose_lines AS (
    SELECT
        response_id,
        unnest(string_split_regex(body, '\r?\n')) AS line,
        generate_subscripts(string_split_regex(body, '\r?\n'), 1)::INTEGER AS line_no
    FROM answers
    WHERE feed = 'shop_list' AND payload IS NULL
),
prose_pieces AS (
    SELECT
        *,
        regexp_extract(line, '(?:^|[^\pL\pN_])(?i:sid)[\s\pZ]*[:：][\s\pZ]*([0-9]+)', 1) AS sid,
        list_transform(
            list_filter(
                string_split_regex(line, '[,，]'), lambda piece: trim(piece, {{white_space}}) <> ''
            ),
            lambda piece: trim(piece, ' -' || chr(9))
        ) AS pieces
    FROM prose_lines
),
prose_shops AS (
    SELECT
        *,
        coalesce(
            list_filter(pieces, lambda piece: regexp_matches(piece, '(?i)店铺名|shop_name|^name'))[1],
            pieces[2]
        ) AS named,
        CASE WHEN named LIKE '%:%' THEN ':' WHEN named LIKE '%：%' THEN '：' ELSE '?' END AS mark,
        nullif(trim(string_split(named, mark)[-1], {{white_space}}), '') AS shop_name,
        list_any_value(list_transform(
            list_filter(pieces, lambda piece: regexp_matches(piece, '(?i)国家|country')) || [line],
            lambda piece: list_filter(
                regexp_extract_all(piece, '[\pL\pN_]+'),
                lambda word: regexp_full_match(word, '[A-Z]{2}')
            )[-1]
        )) AS country
    FROM prose_pieces
    WHERE sid <> ''
)
