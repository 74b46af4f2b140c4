WITH {{listed}}
SELECT shop AS sid, 'msku' AS item_kind, listed_msku AS item FROM listed WHERE item IS NOT NULL
UNION
SELECT shop, 'asin', listed_asin FROM listed WHERE listed_asin IS NOT NULL
