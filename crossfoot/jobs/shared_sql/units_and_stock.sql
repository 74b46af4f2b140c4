{{monthly_products}},
units_and_stock AS (
    (
        WITH pairs(source_field, target_field) AS (
            VALUES ('volume', 'order_units'), ('amount', 'order_sales_amount')
        ),
        source AS (SELECT struct_pack(sid, asin, report_month) AS k, * FROM products),
        target AS (SELECT struct_pack(sid, asin, report_month) AS k, * FROM daily_orders),
        {{verdicts}}
        FROM verdicts
    )
    UNION ALL BY NAME
    (
        WITH pairs(source_field, target_field) AS (
            VALUES ('afn_fulfillable_quantity', 'afn_fulfillable_quantity')
        ),
        source AS (SELECT struct_pack(sid, msku, fnsku, report_month) AS k, * FROM products),
        target AS (SELECT struct_pack(sid, msku, fnsku, report_month) AS k, * FROM daily_orders),
        {{verdicts}}
        FROM verdicts
    )
)
