-- What customers are clustered by.
SELECT
    customer_key,
    max(max(created_at::DATE)) OVER () - max(created_at::DATE) AS recency_days,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(sales_amount), 0) AS revenue
FROM eligible_lines
WHERE customer_key IS NOT NULL AND created_at IS NOT NULL
GROUP BY customer_key
