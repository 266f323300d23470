WITH months AS (
    SELECT
        year, month_number, month_name, quarter,
        coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
        coalesce(sum(gross_margin), 0)::DECIMAL(24, 2) AS gross_margin,
        coalesce(sum(cogs), 0)::DECIMAL(24, 2) AS cogs,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT customer_key) AS customers,
        avg(discount_pct) AS avg_discount,
        (sum(discount_pct) * 10000)::DOUBLE / count(discount_pct) AS discount_points
    FROM dated_lines
    WHERE COLUMNS(['year', 'month_number', 'month_name', 'quarter']) IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (discount_points),
    round_even((gross_margin * 1000000)::DOUBLE / nullif(revenue * 100, 0)::DOUBLE, 0) / 100 AS gross_margin_pct,
    round_even(discount_points, 0) / 100 AS avg_discount_pct,
    100 * (revenue - lag(revenue) OVER series) / nullif(lag(revenue) OVER series, 0) AS revenue_growth_mom
FROM months
WINDOW series AS (ORDER BY year, month_number, month_name, quarter)
