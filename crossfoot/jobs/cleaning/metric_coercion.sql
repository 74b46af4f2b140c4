WITH parsed AS (
    SELECT
        record_id,
        [total_sales_amount, total_sales_quantity, promotional_rebates, gross_profit] AS texts,
        [if({{is_number}}, try_cast(raw AS DOUBLE), NULL) FOR raw IN texts] AS numbers
    FROM api_profit_rows
)
SELECT
    record_id,
    numbers[1] AS total_sales_amount,
    numbers[2] AS total_sales_quantity,
    numbers[3] AS promotional_rebates,
    numbers[4] AS gross_profit,
    (list_count(texts) - list_count(numbers))::INTEGER AS junk_count
FROM parsed
