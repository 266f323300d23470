SELECT
    year,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    lag(revenue) OVER (ORDER BY year) AS previous_revenue,
    (revenue - previous_revenue)::DECIMAL(24, 2) AS variance,
    100 * variance / nullif(previous_revenue, 0) AS variance_pct
FROM dated_lines
WHERE year IS NOT NULL
GROUP BY year
