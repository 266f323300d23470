WITH fact_sales AS (SELECT * FROM publishable_lines)
SELECT
    kpi_id,
    value,
    rag_status,
    (SELECT count(*) FROM fact_sales) AS published_lines,
    (SELECT count(*) FROM sales_extract) - (SELECT count(*) FROM fact_sales) AS withheld_lines
FROM ({kpi_scorecard})
