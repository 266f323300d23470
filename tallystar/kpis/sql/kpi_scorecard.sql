WITH products AS (
    SELECT coalesce(sum(sales_amount), 0) AS revenue
    FROM eligible_lines WHERE product_key IS NOT NULL GROUP BY product_key
),
totals AS (
    SELECT
        coalesce(sum(sales_amount), 0) AS revenue,
        coalesce(sum(gross_margin), 0) AS margin,
        coalesce(sum(target_amount), 0) AS target,
        sum(discount_pct) AS discounts,
        count(discount_pct) AS discounted,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT employee_key) AS reps,
        count(DISTINCT customer_key) AS customers,
        (SELECT m.revenue - m.previous FROM monthly_sums AS m ORDER BY year DESC, month_number DESC LIMIT 1) AS change,
        (SELECT m.previous FROM monthly_sums AS m ORDER BY year DESC, month_number DESC LIMIT 1) AS prior,
        (SELECT sum(best.revenue) FROM (FROM products ORDER BY 1 DESC LIMIT 10) AS best) AS top_ten,
        (SELECT sum(products.revenue) FROM products) AS all_products
    FROM eligible_lines
),
kpis AS (
    SELECT kpi.*
    FROM totals, LATERAL (
        VALUES
            ('KPI-001', 'Total Revenue', 'Sales', 'currency',
             'SUM(sales_amount) WHERE order_status != ''Cancelled''', revenue, 1, 7000000, 4000000),
            ('KPI-002', 'Gross Margin Percentage', 'Profitability', 'percentage',
             '(SUM(gross_margin) / SUM(sales_amount)) * 100', 100 * margin, revenue, 40, 25),
            ('KPI-003', 'Revenue Growth MoM', 'Trend', 'percentage',
             '((current_month_revenue - prior_month_revenue) / prior_month_revenue) * 100', 100 * change, prior, 5, 0),
            ('KPI-004', 'Average Order Value', 'Sales', 'currency',
             'SUM(sales_amount) / COUNT(DISTINCT order_id)', revenue, orders, 2000, 500),
            ('KPI-005', 'Sales Target Attainment', 'Performance', 'percentage',
             '(SUM(sales_amount) / SUM(target_amount)) * 100', 100 * revenue, target, 100, 80),
            ('KPI-006', 'Total Orders', 'Sales', 'count', 'COUNT(DISTINCT order_id)', orders, 1, 1000, 500),
            ('KPI-007', 'Discount Rate', 'Sales', 'percentage',
             'AVG(discount_pct) * 100', 100 * discounts, discounted, 10, 20),
            ('KPI-008', 'Revenue per Employee', 'Productivity', 'currency',
             'SUM(sales_amount) / COUNT(DISTINCT employee_key)', revenue, reps, 250000, 100000),
            ('KPI-009', 'Customer Count', 'Customer', 'count', 'COUNT(DISTINCT customer_key)', customers, 1, 100, 50),
            ('KPI-010', 'Top 10 Products Revenue Share', 'Product', 'percentage',
             'SUM(top_10_products.sales_amount) / SUM(all.sales_amount) * 100', 100 * top_ten, all_products, NULL, NULL)
    ) AS kpi (kpi_id, kpi_name, category, unit, formula, dividend, divisor, green, amber)
),
valued AS (
    SELECT
        *,
        CASE
            WHEN divisor > 0 THEN (dividend * 1000000)::DOUBLE / (divisor * 100)::DOUBLE
            WHEN kpi_id <> 'KPI-007' THEN 0
        END AS ten_thousandths,
        sign(green - amber) AS better
    FROM kpis
)
SELECT
    kpi_id,
    kpi_name,
    category,
    round_even(ten_thousandths, 0) / 10000 AS value,
    unit,
    CASE
        WHEN green IS NULL THEN 'INFO'
        WHEN better * (ten_thousandths / 10000 - green) >= 0 THEN 'GREEN'
        WHEN better * (ten_thousandths / 10000 - amber) >= 0 THEN 'AMBER'
        ELSE 'RED'
    END AS rag_status,
    formula
FROM valued
