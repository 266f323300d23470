WITH good AS (
    SELECT
        'dim_date' AS table_name,
        count(*) AS rows_checked,
        count(*) FILTER (month_number BETWEEN 1 AND 12) AS month_number,
        count(*) FILTER (day_of_month BETWEEN 1 AND 31) AS day_of_month
    FROM clean_dim_date
    UNION ALL BY NAME
    SELECT
        'dim_product' AS table_name,
        count(*) AS rows_checked,
        count(*) FILTER (unit_cost > 0) AS unit_cost,
        count(*) FILTER (list_price > 0) AS list_price
    FROM clean_dim_product
    UNION ALL BY NAME
    SELECT
        'fact_sales' AS table_name,
        count(*) AS rows_checked,
        count(*) FILTER (quantity > 0) AS quantity,
        count(*) FILTER (sales_amount >= 0) AS sales_amount,
        count(*) FILTER (cogs >= 0) AS cogs,
        count(*) FILTER (discount_pct BETWEEN 0 AND 1) AS discount_pct,
        count(*) FILTER (channel IN ('Direct', 'Partner', 'Online', 'Retail')) AS channel
    FROM fact_sales
)
SELECT table_name, column_name, rows_checked, rows_checked - good_rows AS row_count, row_count = 0 AS passed
FROM (UNPIVOT good ON COLUMNS(* EXCLUDE (table_name, rows_checked)) INTO NAME column_name VALUE good_rows)
