SELECT
    (3 - bit_count(grouping(segment, industry, customer_name)))::INT AS level,
    segment, industry, customer_name,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_key) AS customers
FROM eligible_lines
LEFT JOIN customer_members USING (customer_key)
GROUP BY ROLLUP (segment, industry, customer_name)
HAVING count(*) > 0
