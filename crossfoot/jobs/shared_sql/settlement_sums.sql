sum(settlement_sales_amount)::DECIMAL(28, 2) AS settlement_sales_amount,
sum(settlement_units)::BIGINT AS settlement_units,
sum(settlement_promotion_discount)::DECIMAL(28, 2) AS settlement_promotion_discount,
sum(settlement_gross_profit)::DECIMAL(28, 2) AS settlement_gross_profit
