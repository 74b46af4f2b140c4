WITH {{answers}}, {{prose_shops}}
SELECT response_id, line_no, sid, shop_name, country FROM prose_shops
