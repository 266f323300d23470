WITH launches AS (
    SELECT product_key, TRY_CAST(regexp_extract(launch_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS launch_date
    FROM product_members
),
lines AS (
    SELECT full_date, launch_date, acquisition_date, hire_date
    FROM fact_sales
    LEFT JOIN calendar_members USING (date_key)
    LEFT JOIN launches USING (product_key)
    LEFT JOIN customer_members USING (customer_key)
    LEFT JOIN employee_members USING (employee_key)
),
findings (column_name, rows_checked, row_count, least_days) AS (
    SELECT 'launch_date', count(days), count(*) FILTER (days < 0), min(days)
    FROM (SELECT full_date - launch_date AS days FROM lines)
    UNION ALL
    SELECT 'acquisition_date', count(days), count(*) FILTER (days < 0), min(days)
    FROM (SELECT full_date - acquisition_date AS days FROM lines)
    UNION ALL
    SELECT 'hire_date', count(days), count(*) FILTER (days < 0), min(days)
    FROM (SELECT full_date - hire_date AS days FROM lines)
)
SELECT * REPLACE (least_days::INT AS least_days), row_count = 0 AS passed FROM findings
