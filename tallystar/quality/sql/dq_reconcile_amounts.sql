WITH matching AS (
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (abs(sales_amount - cogs - gross_margin) < 1) AS gross_margin,
        count(*) FILTER (abs(quantity * unit_price::DECIMAL(24, 2) * (1 - discount_pct) - sales_amount) < 1)
            AS sales_amount
    FROM fact_sales
)
SELECT
    column_name,
    rows_checked,
    rows_checked - matches AS mismatched_rows,
    matches / nullif(rows_checked, 0) AS match_rate,
    matches * 100 > rows_checked * 99 AS passed
FROM (UNPIVOT matching ON gross_margin, sales_amount INTO NAME column_name VALUE matches)
