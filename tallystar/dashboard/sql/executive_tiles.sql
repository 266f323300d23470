WITH aged AS (
    SELECT
        *,
        full_date > max(full_date) OVER () - INTERVAL 12 MONTH AS is_current,
        full_date > max(full_date) OVER () - INTERVAL 24 MONTH AND NOT is_current AS is_prior
    FROM dated_lines
),
totals AS (
    SELECT
        max(full_date) AS as_of,
        coalesce(sum(sales_amount) FILTER (is_current), 0) AS revenue,
        coalesce(sum(sales_amount) FILTER (is_prior), 0) AS prior_revenue,
        coalesce(sum(gross_margin) FILTER (is_current), 0) AS margin,
        coalesce(sum(gross_margin) FILTER (is_prior), 0) AS prior_margin,
        coalesce(sum(target_amount) FILTER (is_current), 0) AS target,
        count(DISTINCT order_id) FILTER (is_current) AS orders,
        count(DISTINCT order_id) FILTER (is_prior) AS prior_orders
    FROM aged
),
tiles (tile, as_of, value, comparison_value, green, yellow) AS (
    SELECT 'revenue', as_of, revenue::DOUBLE, prior_revenue::DOUBLE, 10000000, 7000000 FROM totals
    UNION ALL
    SELECT 'gross_margin_pct', as_of, 100 * margin / nullif(revenue, 0),
        100 * prior_margin / nullif(prior_revenue, 0), 40, 25
    FROM totals
    UNION ALL
    SELECT 'target_attainment_pct', as_of, 100 * revenue / nullif(target, 0), target, 100, 80 FROM totals
    UNION ALL
    SELECT 'avg_order_value', as_of, revenue / nullif(orders, 0), prior_revenue / nullif(prior_orders, 0), NULL, NULL
    FROM totals
)
SELECT
    * EXCLUDE (green, yellow),
    CASE WHEN value >= green THEN 'green' WHEN value >= yellow THEN 'yellow' WHEN value < yellow THEN 'red' END AS color
FROM tiles
