WITH staged AS (
    SELECT 'raw' AS reached, * FROM typed_lines
    UNION ALL BY NAME
    SELECT reason AS reached, line.* FROM typed_lines AS line JOIN rejected_sales_lines USING (source_row)
    UNION ALL BY NAME SELECT 'written' AS reached, * FROM clean_fact_sales
    UNION ALL BY NAME SELECT if(is_revenue_eligible, 'eligible', 'cancelled') AS reached, * FROM clean_fact_sales
)
SELECT
    stage,
    count(reached) AS line_count,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_key) AS customers,
    count(DISTINCT product_key) AS products,
    avg(gross_margin_pct) AS avg_gross_margin_pct
FROM unnest(['raw', 'orphan', 'null_measure', 'written', 'cancelled', 'eligible']) AS stages (stage)
LEFT JOIN staged ON reached = stage
GROUP BY stage
