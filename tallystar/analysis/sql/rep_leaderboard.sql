SELECT
    year,
    employee_key,
    department,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    coalesce(sum(target_amount), 0)::DECIMAL(24, 2) AS target,
    if(target > 0, 10000 * revenue / (100 * target), 0) AS target_attainment_pct,
    CASE WHEN target_attainment_pct >= 100 THEN 'GREEN' WHEN target_attainment_pct >= 80 THEN 'AMBER' ELSE 'RED' END
        AS rag_status,
    rank() OVER (PARTITION BY year, department ORDER BY revenue DESC) AS department_rank
FROM dated_lines
JOIN employee_members USING (employee_key)
WHERE year IS NOT NULL
GROUP BY year, employee_key, department
