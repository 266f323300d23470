-- The true counts behind the estimates of approx_drill_counts.
SELECT
    grouping(year, category, channel) AS grouping_mask,
    year,
    category,
    channel,
    coalesce(sum(sales_amount), 0) AS revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_key) AS customers
FROM dated_lines
LEFT JOIN product_members USING (product_key)
GROUP BY CUBE (year, category, channel)
