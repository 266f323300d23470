-- The newest delivered version of each line, where it is new or later than all stored ones.
WITH newest AS (
    SELECT DISTINCT ON (sales_key)
        * EXCLUDE (source_row, gross_margin_pct, target_attainment_pct, discount_impact, is_revenue_eligible)
    FROM clean_fact_sales
    WHERE sales_key IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY updated_at DESC, source_row DESC
)
SELECT *, if(sales_key IN (SELECT sales_key FROM fact_sales), 'updated', 'inserted') AS action
FROM newest
WHERE NOT EXISTS (
    FROM fact_sales AS stored WHERE stored.sales_key = newest.sales_key AND stored.updated_at >= newest.updated_at
)
