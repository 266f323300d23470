SELECT
    product_name,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    100 * coalesce(sum(gross_margin), 0) / nullif(revenue, 0) AS gross_margin_pct,
    count(DISTINCT order_id) AS orders
FROM eligible_lines
LEFT JOIN product_members USING (product_key)
GROUP BY product_name
