WITH datasets (dataset, row_count, revenue) AS (
    SELECT 'executive_tiles', count(*), NULL FROM executive_tiles
    UNION ALL SELECT 'monthly_chart_series', count(*), sum(revenue) FROM monthly_chart_series
    UNION ALL SELECT 'revenue_by_category', count(*), sum(revenue) FROM revenue_by_category
    UNION ALL SELECT 'revenue_by_country', count(*), sum(revenue) FROM revenue_by_country
    UNION ALL SELECT 'revenue_by_segment', count(*), sum(revenue) FROM revenue_by_segment
    UNION ALL SELECT 'revenue_yoy_variance', count(*), sum(revenue) FROM revenue_yoy_variance
    UNION ALL SELECT 'revenue_by_channel_month', count(*), sum(revenue) FROM revenue_by_channel_month
    UNION ALL SELECT 'region_kpi_table', count(*), sum(revenue) FILTER (NOT is_total) FROM region_kpi_table
    UNION ALL SELECT 'top_product_names', count(*), sum(revenue) FROM top_product_names
    UNION ALL SELECT 'product_revenue_vs_margin', count(*), sum(revenue) FROM product_revenue_vs_margin
    UNION ALL SELECT 'revenue_category_tree', count(*), sum(revenue) FILTER (level = 2) FROM revenue_category_tree
)
SELECT * REPLACE (if(dataset = 'executive_tiles', NULL, coalesce(revenue, 0))::DECIMAL(24, 2) AS revenue) FROM datasets
