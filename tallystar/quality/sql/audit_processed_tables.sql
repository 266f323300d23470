WITH fact_sales AS (SELECT * FROM clean_fact_sales),
lines AS (SELECT count(*) AS line_count FROM fact_sales)
SELECT 'dq_id_format' AS test_name, *
FROM (
    WITH dim_date AS (SELECT * FROM clean_dim_date), dim_product AS (SELECT * FROM clean_dim_product)
    SELECT * FROM ({dq_id_format})
)
UNION ALL SELECT 'dq_strict_range', * FROM ({dq_strict_range})
UNION ALL SELECT 'dq_null_rate', 'fact_sales', column_name, line_count, null_rows, passed FROM ({dq_null_rate}), lines
UNION ALL
SELECT 'dq_reconcile_amounts', 'fact_sales', column_name, rows_checked, mismatched_rows, passed
FROM ({dq_reconcile_amounts})
UNION ALL
SELECT
    'valid_segment', 'dim_customer', 'segment', count(*),
    count(*) - count(*) FILTER (segment IN ('Enterprise', 'Mid-Market', 'SMB', 'Startup')) AS row_count, row_count = 0
FROM clean_dim_customer
UNION ALL
SELECT
    'cancelled_eligible', 'fact_sales', 'is_revenue_eligible', count(*),
    count(*) FILTER (order_status = 'Cancelled' AND is_revenue_eligible) AS row_count, row_count = 0
FROM fact_sales
