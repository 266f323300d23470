SELECT
    sales_key, order_id, channel, quantity, sales_amount, gross_margin,
    order_status IS DISTINCT FROM 'Cancelled' AS is_revenue_eligible,
    year, month_number, category, product_name, region, country, full_name, segment, customer_name
FROM fact_sales
LEFT JOIN calendar_members USING (date_key)
LEFT JOIN product_members USING (product_key)
LEFT JOIN region_members USING (region_key)
LEFT JOIN employee_members USING (employee_key)
LEFT JOIN customer_members USING (customer_key)
