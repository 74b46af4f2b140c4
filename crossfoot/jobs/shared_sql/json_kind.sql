CASE
    WHEN json_type(node) = 'VARCHAR' THEN 'string'
    WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    ELSE lower(coalesce(json_type(node), 'null'))
END
