SELECT *, 'unchanged' AS action FROM fact_sales ANTI JOIN accepted_changes USING (sales_key)
UNION ALL
SELECT * FROM accepted_changes
