{{answers}},
attempts AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, page_no ORDER BY response_id) AS try
    FROM answers
    WHERE feed <> 'shop_list'
),
steps AS (
    -- One row per call that a request makes, after a first row that stands for its start.
    WITH RECURSIVE walk AS (
        SELECT
            request_id,
            min(feed) AS feed,
            list(struct_pack(
                page_no, try, response_id, transport_error, is_error,
                page_size, max_pages, record_count, declared_total
            )) AS logged,
            0 AS step, NULL::BIGINT AS response_id, false AS accepted,
            0 AS next_page, 1 AS next_try, 0::BIGINT AS seen, NULL::VARCHAR AS stop
        FROM attempts
        GROUP BY request_id
        UNION ALL
        SELECT
            request_id,
            feed,
            logged,
            step + 1,
            response_id,
            coalesce(transport_error IS NULL AND NOT is_error, false) AS taken,
            next_page + taken::INTEGER,
            if(taken, 1, next_try + 1),
            seen + if(taken, coalesce(record_count, 0), 0),
            CASE
                WHEN transport_error IN ('timeout', 'disconnect', 'unreachable') AND try < 3
                    THEN NULL
                WHEN NOT taken THEN 'failed'
                WHEN page_size IS NULL THEN 'unpaged'
                WHEN coalesce(record_count, 0) = 0 THEN 'empty_page'
                WHEN seen + record_count >= declared_total THEN 'total_reached'
                WHEN record_count < page_size THEN 'short_page'
                WHEN next_page + 1 >= max_pages THEN 'page_cap'
            END
        FROM (
            SELECT
                * EXCLUDE response_id,
                unnest([c FOR c IN logged IF c.page_no = next_page AND c.try = next_try][1])
            FROM walk
            WHERE stop IS NULL
        )
    )
    SELECT walk.* EXCLUDE logged, elapsed_ms, record_count, declared_total
    FROM walk LEFT JOIN attempts USING (response_id)
),
audit AS (
    SELECT
        request_id,
        count(response_id) AS calls,
        count(*) FILTER (accepted) AS pages,
        max(seen) AS records,
        arg_max_null(declared_total, step) FILTER (accepted) AS last_total,
        coalesce(sum(elapsed_ms), 0)::BIGINT AS spent_ms,
        if(spent_ms > 300000 AND min(feed) <> 'profit', 'deadline', max(stop)) AS stop_reason,
        count(*) FILTER (accepted AND record_count IS NULL) AS pages_without_array
    FROM steps
    GROUP BY request_id
),
delivered_pages AS (
    SELECT DISTINCT
        response_id, account_id, feed, arguments,
        list_filter(records::JSON[], lambda record: json_type(record) = 'OBJECT') AS objects
    FROM attempts
    WHERE response_id IN (SELECT response_id FROM steps WHERE accepted)
        AND request_id IN (
            SELECT request_id FROM audit WHERE stop_reason NOT IN ('deadline', 'failed')
        )
),
delivered AS (
    SELECT *, generate_subscripts(objects, 1) AS record_no, unnest(objects) AS record
    FROM delivered_pages
)
