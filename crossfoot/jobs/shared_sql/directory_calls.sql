-- The shop list answers that are used when a busy server is asked three times at most.
used AS (
    SELECT answers.*, status, diagnostic, row_number() OVER in_turn AS call_no
    FROM answers JOIN ({{classified_responses}}) USING (response_id)
    WHERE feed = 'shop_list'
    WINDOW in_turn AS (
        PARTITION BY account_id ORDER BY response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY call_no <= 3 AND count(*) FILTER (status <> 'transient') OVER in_turn = 0
)
