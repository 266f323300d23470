WITH orphans AS (
    SELECT 'date_key' AS column_name, date_key AS key_value, * FROM fact_sales ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'product_key', product_key, * FROM fact_sales ANTI JOIN clean_dim_product USING (product_key)
    UNION ALL SELECT 'customer_key', customer_key, * FROM fact_sales ANTI JOIN dim_customer USING (customer_key)
    UNION ALL SELECT 'employee_key', employee_key, * FROM fact_sales ANTI JOIN dim_employee USING (employee_key)
    UNION ALL SELECT 'region_key', region_key, * FROM fact_sales ANTI JOIN dim_region USING (region_key)
)
SELECT
    column_name,
    key_value,
    count(*) AS line_count,
    coalesce(sum(sales_amount) FILTER (order_status IS DISTINCT FROM 'Cancelled'), 0)::DECIMAL(24, 2) AS revenue
FROM orphans
GROUP BY ALL
