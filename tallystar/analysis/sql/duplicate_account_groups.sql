WITH RECURSIVE claims AS (
    SELECT customer_key, kind, lower(regexp_replace(text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS value
    FROM (
        UNPIVOT (SELECT * FROM dim_customer SEMI JOIN customer_members USING (source_row))
        ON customer_name, email INTO NAME kind VALUE text
    )
    WHERE value <> ''
),
spokes AS (SELECT customer_key, min(customer_key) OVER (PARTITION BY kind, value) AS hub FROM claims),
links (source, target) AS (SELECT customer_key, hub FROM spokes UNION SELECT hub, customer_key FROM spokes),
reached (customer_key, origin) AS (
    SELECT customer_key, customer_key FROM customer_members
    UNION
    SELECT target, origin FROM reached JOIN links ON source = customer_key WHERE origin < target
),
grouped AS (SELECT customer_key, min(origin) AS group_key FROM reached GROUP BY ALL),
sales AS (SELECT customer_key, sum(sales_amount) AS revenue FROM eligible_lines GROUP BY ALL)
SELECT
    customer_key,
    group_key,
    count(*) OVER (PARTITION BY group_key) AS group_size,
    coalesce(sum(revenue) OVER (PARTITION BY group_key), 0)::DECIMAL(24, 2) AS group_revenue
FROM grouped
LEFT JOIN sales USING (customer_key)
