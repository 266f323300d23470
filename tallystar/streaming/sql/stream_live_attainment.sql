WITH newest AS (
    SELECT DISTINCT ON (sales_key) *
    FROM typed_lines
    WHERE sales_key IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY updated_at DESC, source_row DESC
)
SELECT
    region_key,
    count(*) AS line_count,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    coalesce(sum(target_amount), 0)::DECIMAL(24, 2) AS target,
    if(target > 0, 10000 * revenue / (100 * target), 0) AS target_attainment_pct,
    CASE WHEN target_attainment_pct >= 100 THEN 'GREEN' WHEN target_attainment_pct >= 80 THEN 'AMBER' ELSE 'RED' END
        AS rag_status
FROM newest
WHERE order_status IS DISTINCT FROM 'Cancelled'
GROUP BY region_key
