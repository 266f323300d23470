SELECT
    year,
    month_number,
    revenue,
    avg(revenue) OVER () AS average_revenue,
    100 * revenue / nullif(target, 0) AS target_attainment_pct,
    100 * margin / nullif(revenue, 0) AS gross_margin_pct,
    100 * (revenue - previous) / nullif(previous, 0) AS growth_pct
FROM monthly_sums
