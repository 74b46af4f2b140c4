WITH {{owned_shops}}
SELECT shop_key, account_id, sid, profile_id, shop_name, country, account_count FROM owned
