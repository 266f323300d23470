SELECT
    segment,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS share_pct
FROM eligible_lines
LEFT JOIN customer_members USING (customer_key)
GROUP BY segment
