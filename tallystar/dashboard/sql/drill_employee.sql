SELECT
    (3 - bit_count(grouping(department, job_title, full_name)))::INT AS level,
    department, job_title, full_name,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT employee_key) AS reps,
    revenue / nullif(reps, 0) AS revenue_per_rep
FROM eligible_lines
LEFT JOIN employee_members USING (employee_key)
GROUP BY ROLLUP (department, job_title, full_name)
HAVING count(*) > 0
