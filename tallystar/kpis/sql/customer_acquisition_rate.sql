SELECT
    year(acquisition_date)::INT AS year,
    month(acquisition_date)::INT AS month_number,
    count(*) AS new_customers,
    (sum(count(*)) OVER (ORDER BY year, month_number))::BIGINT AS total_customers,
    100 * new_customers / total_customers AS acquisition_rate_pct
FROM customer_members
WHERE acquisition_date IS NOT NULL
GROUP BY year, month_number
