WITH customers AS (
    SELECT customer_key, coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue, count(DISTINCT order_id) AS orders
    FROM eligible_lines
    WHERE customer_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    (row_number() OVER (ORDER BY revenue DESC, customer_key))::INT AS position,
    customers.*,
    customer_name,
    segment,
    round_even((revenue * 100)::DOUBLE / nullif(orders, 0), 0) / 100 AS avg_order_value
FROM customers
LEFT JOIN customer_members USING (customer_key)
QUALIFY position <= 20
