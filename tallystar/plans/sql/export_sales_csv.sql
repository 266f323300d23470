SELECT
    line.* REPLACE (
        nullif(order_id, '') AS order_id, nullif(order_status, '') AS order_status, nullif(channel, '') AS channel
    ),
    line.order_status IS DISTINCT FROM 'Cancelled' AS is_revenue_eligible,
    nullif(product_name, '') AS product_name
FROM fact_sales AS line
LEFT JOIN product_members USING (product_key)
