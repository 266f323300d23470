SELECT
    (4 - bit_count(grouping(category, sub_category, brand, product_name)))::INT AS level,
    category, sub_category, brand, product_name,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(DISTINCT order_id) AS orders,
    100 * coalesce(sum(gross_margin), 0) / nullif(revenue, 0) AS gross_margin_pct
FROM eligible_lines
LEFT JOIN product_members USING (product_key)
GROUP BY ROLLUP (category, sub_category, brand, product_name)
HAVING count(*) > 0
