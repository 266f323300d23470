WITH sales AS (
    SELECT region_key, full_date, sum(sales_amount) AS amount
    FROM dated_lines
    WHERE region_key IS NOT NULL AND full_date IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT region_key, unnest((SELECT list_distinct(list(full_date)) FROM calendar_members)) AS full_date
    FROM (SELECT DISTINCT region_key FROM sales)
)
SELECT
    region_key,
    full_date,
    coalesce(amount, 0)::DECIMAL(24, 2) AS revenue,
    (sum(revenue) OVER (PARTITION BY region_key, last_day(full_date) ORDER BY full_date))::DECIMAL(24, 2)
        AS month_to_date,
    (sum(revenue) OVER (PARTITION BY region_key, year(full_date) ORDER BY full_date))::DECIMAL(24, 2) AS year_to_date,
    (sum(revenue) OVER (PARTITION BY region_key ORDER BY full_date RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(24, 2)
        AS trailing_28_days
FROM grid
LEFT JOIN sales USING (region_key, full_date)
