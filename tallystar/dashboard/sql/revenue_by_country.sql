SELECT country, coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue
FROM eligible_lines
LEFT JOIN region_members USING (region_key)
GROUP BY country
