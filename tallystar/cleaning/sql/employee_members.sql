-- The first row of each employee key.
SELECT DISTINCT ON (employee_key) * FROM clean_dim_employee WHERE employee_key IS NOT NULL ORDER BY source_row
