WITH RECURSIVE direct AS (
    SELECT staff.employee_key, min(boss.employee_key) AS manager_key
    FROM employee_members AS staff
    JOIN employee_members AS boss ON boss.employee_id = staff.manager_id
    GROUP BY ALL
),
walk (employee_key, manager_key, visited) AS (
    SELECT employee_key, manager_key, [manager_key] FROM direct
    UNION ALL
    SELECT walk.employee_key, direct.manager_key, list_append(visited, direct.manager_key)
    FROM walk
    JOIN direct ON direct.employee_key = walk.manager_key
    WHERE NOT list_contains(visited, direct.manager_key)
)
SELECT
    employee_key,
    manager_key,
    len(visited)::INT AS distance,
    manager_key NOT IN (SELECT employee_key FROM direct) AS is_top,
    manager_key IN (SELECT employee_key FROM walk WHERE employee_key = manager_key) AS manager_in_loop
FROM walk
