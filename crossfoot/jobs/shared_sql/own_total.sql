list_filter(
    list_transform(
        node ->> ['recordsFiltered', 'total', 'recordsTotal'],
        lambda text: try_cast(regexp_extract(text, '^([0-9]+)(\.0)?$', 1) AS BIGINT)
    ),
    lambda total: total > 0
)[1]
