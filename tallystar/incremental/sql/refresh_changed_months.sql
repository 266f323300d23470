WITH states AS (
    SELECT *, false AS is_after, sales_key IN (SELECT sales_key FROM accepted_changes) AS changed FROM fact_sales
    UNION ALL
    SELECT * EXCLUDE (action), true, action <> 'unchanged' FROM upsert_fact_sales
),
lines AS (SELECT *, order_status IS DISTINCT FROM 'Cancelled' AS counts FROM states)
SELECT
    year,
    month_number,
    coalesce(sum(sales_amount) FILTER (counts AND NOT is_after), 0)::DECIMAL(24, 2) AS revenue_before,
    coalesce(sum(sales_amount) FILTER (counts AND is_after), 0)::DECIMAL(24, 2) AS revenue_after,
    count(DISTINCT order_id) FILTER (counts AND is_after) AS orders_after,
    count(DISTINCT customer_key) FILTER (counts AND is_after) AS customers_after,
    bool_or(changed IS TRUE) AS touched
FROM lines
JOIN calendar_members USING (date_key)
WHERE year IS NOT NULL AND month_number IS NOT NULL
GROUP BY ALL
