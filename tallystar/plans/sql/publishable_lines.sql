-- The newest cleaned version of each line, where it and its five dimension rows pass the gate.
WITH fact_sales AS (
    SELECT DISTINCT ON (sales_key) * FROM clean_fact_sales ORDER BY updated_at DESC NULLS LAST, source_row DESC
)
SELECT * FROM ({unoffending_lines})
