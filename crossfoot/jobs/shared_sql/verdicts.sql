-- Compares "source" with "target", each with its keys in the struct k, on the metrics in "pairs".
source_sums AS (
    SELECT k, source_field AS metric, count(*) AS row_count, sum({{number}}) AS total
    FROM (SELECT k, COLUMNS(* EXCLUDE k)::VARCHAR FROM source)
    UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE k)))
    JOIN pairs ON field = source_field
    GROUP BY ALL
),
target_sums AS (
    SELECT k, source_field AS metric, count(*) AS row_count, sum({{number}}) AS total
    FROM (SELECT k, COLUMNS(* EXCLUDE k)::VARCHAR FROM target)
    UNPIVOT INCLUDE NULLS (raw FOR field IN (COLUMNS(* EXCLUDE k)))
    JOIN pairs ON field = target_field
    GROUP BY ALL
),
judged AS (
    SELECT
        coalesce(s.k, t.k) AS key,
        coalesce(s.metric, t.metric) AS metric,
        s.total AS source_value,
        t.total AS target_value,
        CASE
            WHEN t.metric IS NULL THEN 'source_only'
            WHEN s.metric IS NULL THEN 'target_only'
            ELSE 'both'
        END AS presence,
        abs(s.total - t.total) AS diff,
        presence = 'both' AND coalesce(diff <= 0.01, s.total IS NULL AND t.total IS NULL) AS passed,
        CASE
            WHEN diff IS NOT NULL AND t.total <> 0
                THEN diff::TEXT::DOUBLE / abs(t.total)::TEXT::DOUBLE
            WHEN coalesce(s.total, 0) <> 0 OR coalesce(t.total, 0) <> 0 THEN 1
        END AS diff_rate,
        CASE
            WHEN diff IS NOT NULL AND t.total <> 0 THEN diff * 1000 > abs(t.total)
            ELSE diff_rate IS NOT NULL
        END AS is_exception,
        coalesce(s.total, 0) - coalesce(t.total, 0) AS gap,
        s.row_count AS source_rows
    FROM source_sums AS s
    FULL JOIN target_sums AS t ON s.k IS NOT DISTINCT FROM t.k AND s.metric = t.metric
),
verdicts AS (SELECT key.*, * EXCLUDE key FROM judged)
