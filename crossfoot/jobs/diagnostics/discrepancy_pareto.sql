WITH {{profit_verdicts}},
ranked AS (
    SELECT
        *,
        row_number() OVER largest_first AS place,
        sum(abs(gap)) OVER largest_first AS so_far,
        sum(abs(gap)) OVER (PARTITION BY report_month) AS total
    FROM sales
    WHERE abs(gap) > 0.01
    WINDOW largest_first AS (PARTITION BY report_month ORDER BY abs(gap) DESC, sid, msku)
)
SELECT
    report_month, place, sid, msku,
    abs(gap)::TEXT::DOUBLE AS gap,
    so_far::TEXT::DOUBLE / total::TEXT::DOUBLE AS cumulative_share
FROM ranked
QUALIFY place <= min(place) FILTER (so_far * 5 >= total * 4) OVER (PARTITION BY report_month)
