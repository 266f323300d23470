SELECT
    margin_band,
    channel,
    count(*) AS line_count,
    count(*) FILTER (gross_margin < 0) AS loss_lines,
    coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue,
    coalesce(sum(round_even(quantity * unit_price::DECIMAL(24, 2) * discount_pct, 2)), 0)::DECIMAL(24, 2)
        AS discount_impact
FROM eligible_lines
LEFT JOIN priced_products USING (product_key)
GROUP BY ALL
