WITH regions AS (
    SELECT
        grouping(region) = 1 AS is_total,
        region,
        coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
        coalesce(sum(target_amount), 0)::DECIMAL(24, 2) AS target,
        100 * coalesce(sum(gross_margin), 0) / nullif(revenue, 0) AS gross_margin_pct,
        10000 * revenue / nullif(100 * target, 0) AS target_attainment_pct,
        count(DISTINCT order_id) AS orders
    FROM eligible_lines
    LEFT JOIN region_members USING (region_key)
    GROUP BY ROLLUP (region)
    HAVING count(*) > 0
)
SELECT
    is_total,
    region,
    if(is_total, NULL, row_number() OVER (PARTITION BY is_total ORDER BY revenue DESC, region NULLS LAST))::INT
        AS position,
    * EXCLUDE (is_total, region),
    CASE
        WHEN target_attainment_pct >= 100 THEN 'green'
        WHEN target_attainment_pct >= 80 THEN 'yellow'
        WHEN target_attainment_pct < 80 THEN 'red'
    END AS color
FROM regions
