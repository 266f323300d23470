WITH locations AS (
    SELECT
        region_key,
        coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
        coalesce(sum(gross_margin), 0)::DECIMAL(24, 2) AS gross_margin,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT customer_key) AS customers,
        coalesce(sum(target_amount), 0)::DECIMAL(24, 2) AS target
    FROM eligible_lines
    WHERE region_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    (row_number() OVER (ORDER BY revenue DESC, region_key))::INT AS position,
    locations.*,
    region,
    country,
    round_even((revenue * 1000000)::DOUBLE / nullif(sum(revenue) OVER () * 100, 0)::DOUBLE, 0) / 100
        AS revenue_share_pct,
    round_even((gross_margin * 1000000)::DOUBLE / nullif(revenue * 100, 0)::DOUBLE, 0) / 100 AS gross_margin_pct,
    round_even((revenue * 1000000)::DOUBLE / nullif(target * 100, 0)::DOUBLE, 0) / 100 AS target_attainment_pct
FROM locations
LEFT JOIN region_members USING (region_key)
