WITH blamed AS (
    SELECT
        *,
        concat_ws(
            ',',
            CASE WHEN (date_key IN (SELECT date_key FROM dim_date)) IS NOT TRUE THEN 'date_key' END,
            CASE WHEN (product_key IN (SELECT product_key FROM clean_dim_product)) IS NOT TRUE THEN 'product_key' END,
            CASE WHEN (customer_key IN (SELECT customer_key FROM dim_customer)) IS NOT TRUE THEN 'customer_key' END,
            CASE WHEN (employee_key IN (SELECT employee_key FROM dim_employee)) IS NOT TRUE THEN 'employee_key' END,
            CASE WHEN (region_key IN (SELECT region_key FROM dim_region)) IS NOT TRUE THEN 'region_key' END,
            CASE WHEN quantity IS NULL THEN 'quantity' END,
            CASE WHEN sales_amount IS NULL THEN 'sales_amount' END,
            CASE WHEN cogs IS NULL THEN 'cogs' END
        ) AS bad_columns
    FROM typed_lines
)
SELECT
    source_row, sales_key, order_id, if(contains(bad_columns, '_key'), 'orphan', 'null_measure') AS reason, bad_columns
FROM blamed
WHERE bad_columns <> ''
