WITH cells AS (
    SELECT
        category, segment, channel, year, month_number,
        coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
        coalesce(sum(gross_margin), 0)::DECIMAL(24, 2) AS gross_margin,
        100 * coalesce(sum(gross_margin), 0) / nullif(revenue, 0) AS gross_margin_pct,
        coalesce(sum(cogs), 0)::DECIMAL(24, 2) AS cogs,
        count(DISTINCT order_id) AS orders,
        revenue / nullif(orders, 0) AS avg_order_value,
        100 * revenue / nullif(sum(target_amount), 0) AS target_attainment_pct,
        100 * avg(discount_pct) AS avg_discount_pct,
        revenue / nullif(count(DISTINCT employee_key), 0) AS revenue_per_rep,
        count(DISTINCT customer_key) AS customers,
        coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM dated_lines
    LEFT JOIN product_members USING (product_key)
    LEFT JOIN customer_members USING (customer_key)
    WHERE year IS NOT NULL AND month_number IS NOT NULL
    GROUP BY category, segment, channel, year, month_number
)
SELECT *, 100 * (revenue - lag(revenue) OVER series) / nullif(lag(revenue) OVER series, 0) AS revenue_growth_pct
FROM cells
WINDOW series AS (PARTITION BY category, segment, channel ORDER BY year, month_number)
