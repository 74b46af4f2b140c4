SELECT sid, msku, fnsku, sum(COLUMNS(* EXCLUDE (sid, msku, fnsku, depot, loaded_at)))::BIGINT
FROM wh_stock
GROUP BY ALL
