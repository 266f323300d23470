-- Every order value of each channel, in ascending order.
WITH order_values AS (
    SELECT channel, coalesce(sum(sales_amount), 0) AS value
    FROM eligible_lines
    WHERE order_id IS NOT NULL
    GROUP BY channel, order_id
)
SELECT channel, list(value ORDER BY value) AS ascending FROM order_values GROUP BY channel
