WITH filled AS (
    SELECT count(*) AS all_rows, count(COLUMNS('^(.*_key|order_id|sales_amount|quantity)$')) FROM fact_sales
)
SELECT
    column_name,
    all_rows - filled_rows AS null_rows,
    null_rows / nullif(all_rows, 0) AS null_rate,
    null_rows * 100 < all_rows AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME column_name VALUE filled_rows)
