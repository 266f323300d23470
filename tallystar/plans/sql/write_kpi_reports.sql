WITH reports (report_name, row_count, revenue) AS (
    SELECT 'kpi_results', count(*), (max(value) FILTER (kpi_id = 'KPI-001'))::DECIMAL(24, 2) FROM kpi_scorecard
    UNION ALL SELECT 'kpi_monthly_trend', count(*), sum(revenue) FROM monthly_trend
    UNION ALL SELECT 'top_products', count(*), sum(revenue) FROM top_products
    UNION ALL SELECT 'top_customers', count(*), sum(revenue) FROM top_customers
    UNION ALL SELECT 'regional_performance', count(*), sum(revenue) FROM regional_performance
)
SELECT * REPLACE (coalesce(revenue, 0)::DECIMAL(24, 2) AS revenue) FROM reports
