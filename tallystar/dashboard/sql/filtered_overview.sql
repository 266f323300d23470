WITH tested AS (
    SELECT
        order_id,
        customer_key,
        sales_amount,
        full_date > (SELECT max(full_date) FROM dated_lines) - INTERVAL 12 MONTH AS by_date,
        region IN ('Northern Reach', 'Amber Coast') AS by_region,
        segment IN ('Enterprise', 'SMB') AS by_segment
    FROM dated_lines
    LEFT JOIN region_members USING (region_key)
    LEFT JOIN customer_members USING (customer_key)
),
passing AS (
    SELECT 'none' AS passes, * FROM tested
    UNION ALL SELECT 'date', * FROM tested WHERE by_date
    UNION ALL SELECT 'region', * FROM tested WHERE by_region
    UNION ALL SELECT 'segment', * FROM tested WHERE by_segment
    UNION ALL SELECT 'all', * FROM tested WHERE by_date AND by_region AND by_segment
)
SELECT
    filter_name,
    count(passes) AS line_count,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_key) AS customers
FROM unnest(['none', 'date', 'region', 'segment', 'all']) AS filters (filter_name)
LEFT JOIN passing ON passes = filter_name
GROUP BY filter_name
