WITH yearly AS (
    SELECT product_key, year, coalesce(sum(sales_amount), 0) AS revenue, coalesce(sum(quantity), 0) AS quantity
    FROM dated_lines
    WHERE product_key IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT *, coalesce(r1, 0) - coalesce(r0, 0) AS change, coalesce(q0 > 0 AND q1 > 0, false) AS continued
    FROM yearly AS this (product_key, year, r1, q1)
    FULL JOIN (SELECT product_key, year + 1, revenue, quantity FROM yearly) AS prior (product_key, year, r0, q0)
        USING (product_key, year)
)
SELECT
    category,
    year,
    sum(change)::DECIMAL(24, 2) AS revenue_change,
    fsum(if(continued, (q1 - q0) * r0 / q0, 0)) AS volume_effect,
    fsum(if(continued, r1 - q1 * r0 / q0, 0)) AS price_effect,
    sum(if(continued, 0, change))::DECIMAL(24, 2) AS assortment_effect
FROM paired
LEFT JOIN product_members USING (product_key)
GROUP BY category, year
HAVING count(r0) > 0 AND count(r1) > 0
