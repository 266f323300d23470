WITH contents AS (
    SELECT order_id, product_key, count(*) OVER (PARTITION BY product_key) AS orders
    FROM eligible_lines
    WHERE order_id IS NOT NULL AND product_key IS NOT NULL
    GROUP BY order_id, product_key
)
SELECT
    a.product_key AS product_a,
    b.product_key AS product_b,
    count(*) AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) / a.orders AS confidence,
    count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.orders * b.orders) AS lift
FROM contents AS a
JOIN contents AS b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.orders, b.orders
HAVING count(*) >= 3
