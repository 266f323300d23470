WITH counted (table_name, column_name, rows_checked, row_count) AS (
    SELECT 'dim_date', 'date_key', count(*), count(*) FILTER (length(date_key::VARCHAR) IS DISTINCT FROM 8)
    FROM dim_date
    UNION ALL
    SELECT 'dim_product', 'product_id', count(*), count(*) FILTER (product_id NOT LIKE 'PRD-%') FROM dim_product
    UNION ALL
    SELECT 'dim_customer', 'customer_id', count(*), count(*) FILTER (customer_id NOT LIKE 'CUST-%') FROM dim_customer
    UNION ALL
    SELECT 'dim_employee', 'employee_id', count(*), count(*) FILTER (employee_id NOT LIKE 'EMP-%') FROM dim_employee
)
SELECT *, row_count = 0 AS passed FROM counted
