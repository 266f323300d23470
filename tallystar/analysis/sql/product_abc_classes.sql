WITH products AS (
    SELECT
        product_key,
        sum(sales_amount)::DECIMAL(24, 2) AS revenue,
        row_number() OVER (ORDER BY revenue DESC, product_key) AS position,
        sum(revenue) OVER (ORDER BY revenue DESC, product_key) AS reached,
        sum(revenue) OVER () AS total
    FROM eligible_lines
    WHERE product_key IS NOT NULL
    GROUP BY product_key
    HAVING revenue > 0
)
SELECT
    product_key,
    position,
    revenue,
    100 * reached / total AS cumulative_share_pct,
    CASE WHEN reached - revenue < 0.8 * total THEN 'A' WHEN reached - revenue < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM products
