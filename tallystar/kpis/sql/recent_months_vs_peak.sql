SELECT
    year,
    month_number,
    revenue,
    100 * (revenue - previous) / nullif(previous, 0) AS growth_pct,
    revenue / nullif(max(revenue) OVER (), 0) AS ratio_to_peak
FROM monthly_sums
ORDER BY year DESC, month_number DESC
LIMIT 12
