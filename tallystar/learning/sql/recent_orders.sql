-- The orders that get a cancellation risk, with what became of them.
SELECT
    order_id,
    coalesce(sum(sales_amount), 0) AS order_value,
    bool_and(order_status IS NOT DISTINCT FROM 'Cancelled') AS is_cancelled
FROM fact_sales
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING min(created_at) >= '2023-07-01'
