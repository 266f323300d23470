-- The lines that offend no blocking check but key uniqueness, and whose five dimension rows pass the gate.
SELECT *
FROM fact_sales
WHERE sales_key IS NOT NULL
    AND order_id IS NOT NULL
    AND quantity >= 1 AND unit_price >= 0.01 AND sales_amount >= 0 AND cogs >= 0
    AND coalesce(discount_pct, 0) BETWEEN 0 AND 1
    AND order_status IN ('Open', 'Confirmed', 'Shipped', 'Delivered', 'Cancelled')
    AND date_key IN (
        SELECT date_key
        FROM clean_dim_date
        WHERE full_date IS NOT NULL
            AND year BETWEEN 2000 AND 2030 AND month_number BETWEEN 1 AND 12
            AND coalesce(day_of_month, 1) BETWEEN 1 AND 31
            AND quarter IN ('Q1', 'Q2', 'Q3', 'Q4')
    )
    AND product_key IN (
        SELECT product_key
        FROM clean_dim_product
        WHERE product_id || product_name || category IS NOT NULL AND unit_cost >= 0 AND list_price >= 0
    )
    AND customer_key IN (
        SELECT customer_key FROM clean_dim_customer WHERE customer_id || customer_name || segment IS NOT NULL
    )
    AND employee_key IN (
        SELECT employee_key FROM clean_dim_employee WHERE employee_id || full_name || department IS NOT NULL
    )
    AND region_key IN (SELECT region_key FROM clean_dim_region WHERE country || region || city || currency IS NOT NULL)
