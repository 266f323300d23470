WITH counts AS (
    SELECT DISTINCT ON (date_key, product_key) *
    FROM inventory_snapshots
    WHERE COLUMNS(*) IS NOT NULL
    ORDER BY source_row DESC
),
years AS (
    SELECT year, count(DISTINCT date_key) AS snapshots, sum(inventory_value) / snapshots AS average_inventory
    FROM counts
    JOIN calendar_members USING (date_key)
    WHERE year IS NOT NULL
    GROUP BY year
),
costs AS (SELECT year, sum(cogs) AS cost FROM dated_lines GROUP BY year)
SELECT years.*, coalesce(cost, 0)::DECIMAL(24, 2) AS cogs, cogs / nullif(average_inventory, 0) AS turnover
FROM years
LEFT JOIN costs USING (year)
