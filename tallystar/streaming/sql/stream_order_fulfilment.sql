WITH reports AS (
    SELECT *, min(updated_at) FILTER (order_status = 'Open') OVER (PARTITION BY order_id) AS opened_at
    FROM typed_lines
    WHERE order_id IS NOT NULL
),
closings AS (
    SELECT
        order_id,
        opened_at,
        min(updated_at) FILTER (order_status = 'Cancelled') AS cancelled_at,
        min(updated_at) FILTER (order_status IN ('Cancelled', 'Delivered')) AS closed_at
    FROM reports
    WHERE updated_at >= opened_at
    GROUP BY ALL
)
SELECT
    order_id,
    opened_at,
    closed_at,
    CASE WHEN closed_at IS NULL THEN 'Pending' WHEN closed_at = cancelled_at THEN 'Cancelled' ELSE 'Delivered' END
        AS outcome,
    date_diff('second', opened_at, closed_at) AS seconds_to_close
FROM closings
