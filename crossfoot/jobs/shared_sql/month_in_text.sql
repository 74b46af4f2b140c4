CASE
    WHEN try_cast(regexp_extract(text, '([0-9]{4})[-/.年]([0-9]{1,2})', 2) AS INTEGER)
        BETWEEN 1 AND 12
    THEN regexp_extract(text, '([0-9]{4})[-/.年]([0-9]{1,2})', 1) || '-'
        || lpad(regexp_extract(text, '([0-9]{4})[-/.年]([0-9]{1,2})', 2), 2, '0')
END
