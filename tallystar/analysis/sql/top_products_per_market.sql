WITH products AS (
    SELECT country, year, product_key, coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue
    FROM dated_lines
    JOIN region_members USING (region_key)
    WHERE country IS NOT NULL AND year IS NOT NULL AND product_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    country,
    year,
    (row_number() OVER (PARTITION BY country, year ORDER BY revenue DESC, product_key))::INT AS position,
    product_key,
    product_name,
    revenue,
    100 * revenue / nullif(sum(revenue) OVER (PARTITION BY country, year), 0) AS market_share_pct
FROM products
LEFT JOIN product_members USING (product_key)
QUALIFY position <= 5
