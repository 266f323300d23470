SELECT
    department,
    count(DISTINCT staff.employee_key) FILTER (is_active) AS headcount,
    count(DISTINCT line.employee_key) AS selling_reps,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    revenue / nullif(headcount, 0) AS revenue_per_head,
    revenue / nullif(selling_reps, 0) AS revenue_per_rep
FROM employee_members AS staff
LEFT JOIN eligible_lines AS line ON line.employee_key = staff.employee_key
GROUP BY department
