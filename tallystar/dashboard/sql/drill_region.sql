SELECT
    (4 - bit_count(grouping(region, country, sub_region, city)))::INT AS level,
    region, country, sub_region, city,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    coalesce(sum(target_amount), 0)::DECIMAL(24, 2) AS target,
    count(DISTINCT customer_key) AS customers,
    100 * revenue / nullif(target, 0) AS target_attainment_pct
FROM eligible_lines
LEFT JOIN region_members USING (region_key)
GROUP BY ROLLUP (region, country, sub_region, city)
HAVING count(*) > 0
