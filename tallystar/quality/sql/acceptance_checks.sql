WITH tests (check_name, observed, passed) AS (
    SELECT 'fact_rows', count(*), count(*) >= 1000 FROM fact_sales
    UNION ALL SELECT 'calendar_rows', count(*), count(*) > 0 FROM clean_dim_date
    UNION ALL SELECT 'cancelled_eligible', count(*), count(*) = 0 FROM eligible_lines WHERE order_status = 'Cancelled'
    UNION ALL SELECT 'kpi_rows', count(*), count(*) = 10 FROM kpi_scorecard
    UNION ALL SELECT 'revenue', value, value > 0 FROM kpi_scorecard WHERE kpi_id = 'KPI-001'
    UNION ALL SELECT 'gross_margin_pct', value, value BETWEEN 0 AND 100 FROM kpi_scorecard WHERE kpi_id = 'KPI-002'
    UNION ALL SELECT 'avg_order_value', value, value > 0 FROM kpi_scorecard WHERE kpi_id = 'KPI-004'
    UNION ALL SELECT 'target_attainment', value, value > 0 FROM kpi_scorecard WHERE kpi_id = 'KPI-005'
    UNION ALL SELECT 'discount_rate', value, value BETWEEN 0 AND 100 FROM kpi_scorecard WHERE kpi_id = 'KPI-007'
    UNION ALL SELECT 'trend_rows', count(*), count(*) >= 12 FROM monthly_trend
    UNION ALL SELECT 'top_product_rows', count(*), count(*) > 0 FROM top_products
    UNION ALL
    SELECT 'region_share_total', coalesce(sum(revenue_share_pct::DECIMAL(24, 2)), 0) AS total, total BETWEEN 99 AND 101
    FROM regional_performance
)
SELECT check_name, observed::DOUBLE AS observed, passed IS TRUE AS passed FROM tests
