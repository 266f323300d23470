-- The customers who get a churn risk, with what became of them.
SELECT
    customer_key,
    count(DISTINCT order_id) FILTER (created_at < '2023-07-01') AS past_orders,
    max(created_at) < '2023-07-01' AS churned
FROM eligible_lines
WHERE customer_key IS NOT NULL AND created_at < '2024-01-01'
GROUP BY customer_key
HAVING min(created_at) < '2023-07-01'
