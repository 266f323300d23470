-- Every morning's table is worked out anew from all that had been delivered by then.
WITH mornings AS (
    SELECT DISTINCT received_at::DATE + (received_at::TIME > TIME '06:00:00')::INT AS refresh_date FROM sales_extract
),
winners AS (
    SELECT DISTINCT ON (refresh_date, sales_key) refresh_date, line.*
    FROM typed_lines AS line
    JOIN mornings ON received_at <= refresh_date + INTERVAL 6 HOUR
    WHERE source_row IN (SELECT source_row FROM clean_fact_sales)
        AND sales_key IS NOT NULL AND updated_at IS NOT NULL
        AND NOT EXISTS (
            FROM fact_sales AS stored WHERE stored.sales_key = line.sales_key AND stored.updated_at >= line.updated_at
        )
    ORDER BY updated_at DESC, source_row DESC
),
states AS (
    SELECT * FROM (SELECT * FROM mornings, fact_sales) ANTI JOIN winners USING (refresh_date, sales_key)
    UNION ALL BY NAME
    SELECT * FROM winners
)
SELECT
    refresh_date,
    count(counted) AS line_count,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_key) AS customers,
    if(revenue > 0, 100 * coalesce(sum(gross_margin), 0) / revenue, 0) AS gross_margin_pct,
    if(sum(target_amount) > 0, 100 * revenue / sum(target_amount), 0) AS target_attainment_pct,
    if(orders > 0, revenue / orders, 0) AS avg_order_value
FROM mornings
LEFT JOIN (SELECT *, true AS counted FROM states WHERE order_status IS DISTINCT FROM 'Cancelled') USING (refresh_date)
GROUP BY refresh_date
