CASE WHEN {{is_number}} THEN CAST(regexp_replace(raw, '[\s\v]', '', 'g') AS DECIMAL(32, 12)) END
