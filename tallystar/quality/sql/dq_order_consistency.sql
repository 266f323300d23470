SELECT
    order_id,
    count(*) AS line_count,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [date_key]) > 1 THEN 'date_key' END,
        CASE WHEN count(DISTINCT [customer_key]) > 1 THEN 'customer_key' END,
        CASE WHEN count(DISTINCT [region_key]) > 1 THEN 'region_key' END,
        CASE WHEN count(DISTINCT [employee_key]) > 1 THEN 'employee_key' END,
        CASE WHEN count(DISTINCT [order_status]) > 1 THEN 'order_status' END,
        CASE WHEN count(DISTINCT [channel]) > 1 THEN 'channel' END
    ) AS conflicting_columns,
    count(*) - count(DISTINCT [line_number]) AS repeated_lines
FROM fact_sales
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING conflicting_columns <> '' OR repeated_lines > 0
