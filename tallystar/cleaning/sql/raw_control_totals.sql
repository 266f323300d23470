SELECT
    received_at::DATE AS received_date,
    count(*) AS row_count,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    count(DISTINCT order_id) AS orders
FROM typed_lines
GROUP BY ROLLUP (received_date)
