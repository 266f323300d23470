WITH reported AS (
    SELECT updated_at, order_status, sales_amount, min(received_at) > updated_at + INTERVAL 168 HOUR AS is_late
    FROM typed_lines
    WHERE sales_key IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY sales_key, updated_at, order_status, sales_amount
)
SELECT
    updated_at::DATE AS event_date,
    order_status,
    count(*) FILTER (NOT is_late) AS event_count,
    coalesce(sum(sales_amount) FILTER (NOT is_late), 0)::DECIMAL(24, 2) AS amount,
    count(*) FILTER (is_late) AS late_events
FROM reported
GROUP BY ALL
