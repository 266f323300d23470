WITH aged AS (
    SELECT *, date_trunc('month', min(full_date) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM dated_lines
    WHERE customer_key IS NOT NULL AND full_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM aged GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, full_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_key) AS active_customers,
    100 * active_customers / cohort_size AS retention_pct,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue
FROM aged
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
