-- The revenue that forecasts are held against.
SELECT region, date_trunc('month', full_date)::DATE AS month_start, coalesce(sum(sales_amount), 0) AS revenue
FROM dated_lines
JOIN region_members USING (region_key)
GROUP BY ALL
