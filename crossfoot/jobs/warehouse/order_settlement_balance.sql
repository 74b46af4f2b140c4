WITH moves(sid, balance_date, ordered, settled) AS (
    SELECT sid, report_date, coalesce(order_units, 0), 0 FROM wh_order_daily
    UNION ALL
    SELECT sid, settlement_date, 0, coalesce(settlement_units, 0) FROM wh_settlement
),
days AS (
    SELECT
        sid,
        balance_date,
        sum(ordered)::BIGINT AS ordered_units,
        sum(settled)::BIGINT AS settled_units
    FROM moves
    WHERE sid IS NOT NULL AND balance_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (sum(ordered_units - settled_units) OVER shop)::BIGINT AS open_units,
    (sum(ordered_units - settled_units) OVER (shop RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT
        AS week_change
FROM days
WINDOW shop AS (PARTITION BY sid ORDER BY balance_date)
