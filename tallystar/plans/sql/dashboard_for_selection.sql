WITH audience AS (
    SELECT
        line.* EXCLUDE (full_date, year, quarter, month_number, month_name),
        full_date > as_of - INTERVAL 12 MONTH AS is_current,
        full_date > as_of - INTERVAL 24 MONTH AND NOT is_current AS is_prior
    FROM (SELECT *, max(full_date) OVER () AS as_of FROM dated_lines) AS line
    JOIN region_members USING (region_key)
    JOIN customer_members USING (customer_key)
    WHERE region IN ('Northern Reach', 'Amber Coast') AND segment IN ('Enterprise', 'SMB')
),
periods AS (
    SELECT
        coalesce(sum(sales_amount) FILTER (is_current), 0) AS revenue,
        coalesce(sum(sales_amount) FILTER (is_prior), 0) AS prior_revenue,
        100 * coalesce(sum(gross_margin) FILTER (is_current), 0) / nullif(revenue, 0) AS margin,
        100 * coalesce(sum(gross_margin) FILTER (is_prior), 0) / nullif(prior_revenue, 0) AS prior_margin,
        coalesce(sum(target_amount) FILTER (is_current), 0) AS target,
        revenue / nullif(count(DISTINCT order_id) FILTER (is_current), 0) AS order_value,
        prior_revenue / nullif(count(DISTINCT order_id) FILTER (is_prior), 0) AS prior_order_value
    FROM audience
),
all_months AS (WITH fact_sales AS (SELECT * FROM audience) SELECT * FROM ({monthly_chart_series})),
all_years AS (WITH fact_sales AS (SELECT * FROM audience) SELECT * FROM ({revenue_yoy_variance})),
written (dataset, keys, value, comparison) AS (
    WITH fact_sales AS (SELECT * FROM audience WHERE is_current)
    SELECT 'executive_tiles', ['revenue'], revenue::DOUBLE, prior_revenue::DOUBLE FROM periods
    UNION ALL SELECT 'executive_tiles', ['gross_margin_pct'], margin, prior_margin FROM periods
    UNION ALL
    SELECT 'executive_tiles', ['target_attainment_pct'], 100 * revenue / nullif(target, 0), target FROM periods
    UNION ALL SELECT 'executive_tiles', ['avg_order_value'], order_value, prior_order_value FROM periods
    UNION ALL
    SELECT 'monthly_chart_series', [year::TEXT, month_number::TEXT], shown.revenue, all_months.growth_pct
    FROM ({monthly_chart_series}) AS shown JOIN all_months USING (year, month_number)
    UNION ALL
    SELECT 'revenue_yoy_variance', [year::TEXT], shown.revenue, all_years.variance_pct
    FROM ({revenue_yoy_variance}) AS shown JOIN all_years USING (year)
    UNION ALL SELECT 'revenue_by_category', [category], revenue, NULL FROM ({revenue_by_category})
    UNION ALL SELECT 'revenue_by_country', [country], revenue, NULL FROM ({revenue_by_country})
    UNION ALL SELECT 'revenue_by_segment', [segment], revenue, NULL FROM ({revenue_by_segment})
    UNION ALL
    SELECT 'revenue_by_channel_month', [year::TEXT, month_number::TEXT, channel], revenue, NULL
    FROM ({revenue_by_channel_month})
    UNION ALL SELECT 'region_kpi_table', [is_total::TEXT, region], revenue, NULL FROM ({region_kpi_table})
    UNION ALL SELECT 'top_product_names', [product_name], revenue, NULL FROM ({top_product_names})
    UNION ALL SELECT 'product_revenue_vs_margin', [product_name], revenue, NULL FROM ({product_revenue_vs_margin})
    UNION ALL
    SELECT 'revenue_category_tree', [level::TEXT, category, sub_category], revenue, NULL FROM ({revenue_category_tree})
)
SELECT dataset, keys[1] AS key_1, keys[2] AS key_2, keys[3] AS key_3, value, comparison FROM written
