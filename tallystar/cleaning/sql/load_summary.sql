SELECT
    count(*) AS total_rows,
    count(*) FILTER (is_revenue_eligible) AS eligible_rows,
    coalesce(sum(sales_amount) FILTER (is_revenue_eligible), 0)::DECIMAL(24, 2) AS revenue,
    avg(gross_margin_pct) FILTER (is_revenue_eligible) AS avg_gross_margin_pct,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_key) AS customers,
    count(DISTINCT product_key) AS products,
    (SELECT min(full_date) FROM clean_dim_date) AS first_date,
    (SELECT max(full_date) FROM clean_dim_date) AS last_date
FROM clean_fact_sales
