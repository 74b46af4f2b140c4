-- The shop records in "last_answers".
usable AS (
    SELECT *, coalesce(records -> '$[*]', [payload]) AS items
    FROM last_answers
    WHERE transport_error IS NULL AND NOT is_error
),
shops AS (
    SELECT account_id, line_no AS position, sid, NULL AS profile_id, shop_name, country
    FROM usable JOIN prose_shops USING (response_id)
    UNION ALL
    SELECT
        account_id,
        position,
        list_filter(item ->> ['sid', 's_id', 'id', 'store_id'], lambda text: text <> '')[1],
        list_filter(item ->> ['profile_id', 'profileId'], lambda text: text <> '')[1],
        list_filter(
            item ->> ['name', 'shop_name', 'alias', 'store_name'], lambda text: text <> ''
        )[1],
        list_filter(item ->> ['country', 'country_code', 'region'], lambda text: text <> '')[1]
    FROM (SELECT *, generate_subscripts(items, 1) AS position, unnest(items) AS item FROM usable)
    WHERE json_type(item) = 'OBJECT'
)
