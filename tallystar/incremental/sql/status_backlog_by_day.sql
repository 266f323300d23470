WITH changes (status_date, order_status) AS (
    SELECT valid_from::DATE, order_status FROM line_status_history
    UNION
    SELECT valid_to::DATE, order_status FROM line_status_history WHERE NOT is_current
)
SELECT
    status_date,
    changes.order_status,
    count(*) FILTER (valid_from::DATE = status_date) AS entered,
    count(*) FILTER (valid_to::DATE = status_date) AS exited,
    count(*) FILTER (is_current OR valid_to::DATE > status_date) AS closing_lines
FROM changes
JOIN line_status_history AS history
    ON history.order_status IS NOT DISTINCT FROM changes.order_status AND valid_from::DATE <= status_date
GROUP BY status_date, changes.order_status
