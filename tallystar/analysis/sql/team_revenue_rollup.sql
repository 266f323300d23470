WITH teams (head, member) AS (
    SELECT manager_key, employee_key FROM management_chain
    UNION
    SELECT employee_key, employee_key FROM employee_members
)
SELECT
    head AS employee_key,
    count(DISTINCT member) AS team_size,
    coalesce(sum(sales_amount) FILTER (member = head), 0)::DECIMAL(24, 2) AS own_revenue,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS team_revenue,
    coalesce(sum(target_amount), 0)::DECIMAL(24, 2) AS team_target,
    100 * team_revenue / nullif(team_target, 0) AS team_attainment_pct
FROM teams
LEFT JOIN eligible_lines AS line ON line.employee_key = member
GROUP BY head
