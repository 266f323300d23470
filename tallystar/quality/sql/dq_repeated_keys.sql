WITH copies (table_name, key_value, content) AS (
    SELECT 'dim_date', date_key, t::TEXT FROM (SELECT * EXCLUDE (source_row) FROM dim_date) AS t
    UNION ALL SELECT 'dim_product', product_key, t::TEXT FROM (SELECT * EXCLUDE (source_row) FROM dim_product) AS t
    UNION ALL SELECT 'dim_customer', customer_key, t::TEXT FROM (SELECT * EXCLUDE (source_row) FROM dim_customer) AS t
    UNION ALL SELECT 'dim_employee', employee_key, t::TEXT FROM (SELECT * EXCLUDE (source_row) FROM dim_employee) AS t
    UNION ALL SELECT 'dim_region', region_key, t::TEXT FROM (SELECT * EXCLUDE (source_row) FROM dim_region) AS t
    UNION ALL SELECT 'fact_sales', sales_key, t::TEXT FROM fact_sales AS t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS variants
FROM copies
GROUP BY table_name, key_value
HAVING count(*) > 1
