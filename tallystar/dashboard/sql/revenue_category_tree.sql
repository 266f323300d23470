WITH nodes AS (SELECT level, category, sub_category, revenue FROM drill_product WHERE level <= 2)
SELECT node.*, 100 * node.revenue / nullif(parent.revenue, 0) AS parent_share_pct
FROM nodes AS node
LEFT JOIN nodes AS parent
    ON parent.level = node.level - 1 AND (parent.level = 0 OR parent.category IS NOT DISTINCT FROM node.category)
