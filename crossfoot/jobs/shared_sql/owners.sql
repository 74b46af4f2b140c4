owners AS (SELECT sid::VARCHAR AS shop, min(account_id) AS owner FROM shop_records GROUP BY ALL)
