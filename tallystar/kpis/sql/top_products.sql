WITH products AS (
    SELECT
        product_key,
        coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
        coalesce(sum(gross_margin), 0)::DECIMAL(24, 2) AS gross_margin,
        count(DISTINCT order_id) AS orders,
        coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM eligible_lines
    WHERE product_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    (row_number() OVER (ORDER BY revenue DESC, product_key))::INT AS position,
    products.*,
    product_name,
    category,
    round_even((gross_margin * 1000000)::DOUBLE / nullif(revenue * 100, 0)::DOUBLE, 0) / 100 AS gross_margin_pct
FROM products
LEFT JOIN product_members USING (product_key)
QUALIFY position <= 20
