{{delivered}},
pairs AS (FROM {{metric_pairs}} WHERE table_name = 'wh_stock'),
source AS (
    SELECT
        {
            'sid': coalesce(
                nullif(record ->> 'sid', ''),
                try_cast(arguments AS JSON) ->> 'sid',
                record ->> 'sid'
            ),
            'msku': record ->> 'seller_sku',
            'fnsku': record ->> 'fnsku'
        } AS k,
        {{stock_quantities}}
    FROM delivered
    WHERE feed = 'stock'
),
target AS (
    SELECT {'sid': sid::VARCHAR, 'msku': msku, 'fnsku': fnsku} AS k, *
    FROM wh_stock
    WHERE sid IN (SELECT sid FROM shop_records)
),
{{verdicts}}
