-- The sums of each month that has eligible lines, beside the revenue of the month with lines before.
SELECT
    year,
    month_number,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    coalesce(sum(gross_margin), 0) AS margin,
    coalesce(sum(target_amount), 0) AS target,
    lag(revenue) OVER (ORDER BY year, month_number) AS previous
FROM dated_lines
WHERE year IS NOT NULL AND month_number IS NOT NULL
GROUP BY year, month_number
