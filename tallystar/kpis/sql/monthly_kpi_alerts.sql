WITH months AS (
    SELECT
        region_key,
        year,
        month_number,
        100 * coalesce(sum(sales_amount), 0) AS revenue,
        100 * coalesce(sum(gross_margin), 0) AS margin,
        100 * sum(target_amount) AS target,
        100 * sum(discount_pct) / count(discount_pct) AS discount
    FROM dated_lines
    WHERE COLUMNS(['region_key', 'year', 'month_number']) IS NOT NULL
    GROUP BY ALL
),
kpis (region_key, kpi_id, year, month_number, value, green, amber) AS (
    SELECT region_key, 'KPI-002', year, month_number, if(revenue > 0, 100 * margin / revenue, 0) AS v, v >= 40, v >= 25
    FROM months
    UNION ALL
    SELECT region_key, 'KPI-005', year, month_number, if(target > 0, 100 * revenue / target, 0) AS v, v >= 100, v >= 80
    FROM months
    UNION ALL
    SELECT region_key, 'KPI-007', year, month_number, discount, discount <= 10, discount <= 20
    FROM months
)
SELECT
    * EXCLUDE (green, amber),
    CASE WHEN green THEN 'GREEN' WHEN amber THEN 'AMBER' ELSE 'RED' END AS rag_status,
    lag(rag_status) OVER (PARTITION BY region_key, kpi_id ORDER BY year, month_number) AS previous_status
FROM kpis
QUALIFY rag_status <> previous_status
