SELECT
    line.source_row,
    order_id,
    line_number,
    product_key,
    TRY_CAST(round(list_price * (1 - discount_pct * 0.5), 2) AS DECIMAL(10, 2)) AS unit_price,
    TRY_CAST(round(quantity * unit_price::DECIMAL(24, 2) * (1 - discount_pct), 2) AS DECIMAL(14, 2)) AS sales_amount,
    TRY_CAST(quantity * unit_cost::DECIMAL(24, 2) AS DECIMAL(14, 2)) AS cogs,
    TRY_CAST(sales_amount - cogs AS DECIMAL(14, 2)) AS gross_margin,
    TRY_CAST(round(sales_amount::DECIMAL(24, 2) * target_factor, 2) AS DECIMAL(14, 2)) AS target_amount
FROM unpriced_lines AS line
JOIN priced_products USING (product_key)
