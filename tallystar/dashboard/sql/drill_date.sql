SELECT
    (4 - bit_count(grouping(year, quarter, month_name, full_date)))::INT AS level,
    year, quarter, month_name, full_date,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_key) AS customers,
    revenue / nullif(orders, 0) AS avg_order_value
FROM dated_lines
GROUP BY ROLLUP (year, quarter, month_name, full_date)
HAVING count(*) > 0
