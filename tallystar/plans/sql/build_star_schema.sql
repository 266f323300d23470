WITH loads (table_name, rows_read, rows_written) AS (
    VALUES
        ('dim_date', (SELECT count(*) FROM dim_date), (SELECT count(*) FROM clean_dim_date)),
        ('dim_product', (SELECT count(*) FROM dim_product), (SELECT count(*) FROM clean_dim_product)),
        ('dim_customer', (SELECT count(*) FROM dim_customer), (SELECT count(*) FROM clean_dim_customer)),
        ('dim_employee', (SELECT count(*) FROM dim_employee), (SELECT count(*) FROM clean_dim_employee)),
        ('dim_region', (SELECT count(*) FROM dim_region), (SELECT count(*) FROM clean_dim_region)),
        ('fact_sales', (SELECT count(*) FROM sales_extract), (SELECT count(*) FROM clean_fact_sales))
)
SELECT
    *,
    rows_read - rows_written AS rows_dropped,
    if(table_name = 'fact_sales', (SELECT count(*) FROM rejected_sales_lines WHERE reason = 'orphan'), 0) AS orphan_rows
FROM loads
