WITH {{answers}}, {{prose_shops}},
last_answers AS (
    FROM answers
    WHERE feed = 'shop_list'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY account_id)
),
{{answered_shops}},
{{owned_answers}}
SELECT shop_key, account_id, sid, profile_id, shop_name, country FROM owned
