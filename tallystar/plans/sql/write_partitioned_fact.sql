SELECT
    year::BIGINT * 100 + month_number AS year_month,
    count(*) AS row_count,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    count(DISTINCT product_key) AS products,
    count(DISTINCT customer_key) AS customers
FROM fact_sales
LEFT JOIN calendar_members USING (date_key)
GROUP BY ALL
