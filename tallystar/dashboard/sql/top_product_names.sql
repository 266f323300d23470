SELECT (row_number() OVER (ORDER BY revenue DESC, product_name))::INT AS position, product_name, revenue
FROM product_revenue_vs_margin
WHERE product_name IS NOT NULL
QUALIFY position <= 10
