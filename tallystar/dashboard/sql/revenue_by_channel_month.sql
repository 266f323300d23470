SELECT year, month_number, channel, coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue
FROM dated_lines
WHERE year IS NOT NULL AND month_number IS NOT NULL
GROUP BY ALL
