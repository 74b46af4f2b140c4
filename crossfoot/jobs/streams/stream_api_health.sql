SELECT
    feed,
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS calls,
    count(transport_error) AS transport_errors,
    count(*) FILTER (attempt > 1) AS retries,
    avg(elapsed_ms) AS mean_elapsed_ms,
    max(elapsed_ms) AS max_elapsed_ms,
    count(transport_error) * 5 > count(*) AS unhealthy
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY ALL
