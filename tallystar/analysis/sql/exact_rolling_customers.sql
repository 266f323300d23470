-- The true counts behind the estimates of approx_rolling_customers.
WITH lines AS (SELECT channel, customer_key, date_trunc('month', full_date)::DATE AS month_start FROM dated_lines)
SELECT
    cell.channel,
    cell.month_start,
    count(*) FILTER (lines.month_start = cell.month_start) AS line_count,
    count(DISTINCT customer_key) FILTER (lines.month_start = cell.month_start) AS month_customers,
    count(DISTINCT customer_key) AS trailing_customers
FROM (SELECT DISTINCT channel, month_start FROM lines) AS cell
JOIN lines
    ON lines.channel IS NOT DISTINCT FROM cell.channel
    AND lines.month_start BETWEEN cell.month_start - INTERVAL 11 MONTH AND cell.month_start
GROUP BY cell.channel, cell.month_start
