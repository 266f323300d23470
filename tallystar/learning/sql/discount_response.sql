SELECT
    category,
    count(*) AS line_count,
    if(count(DISTINCT discount_pct) > 1, regr_intercept(ln(quantity), discount_pct), NULL) AS intercept,
    if(count(DISTINCT discount_pct) > 1, regr_slope(ln(quantity), discount_pct), NULL) AS slope,
    if(count(DISTINCT discount_pct) > 1 AND count(DISTINCT quantity) > 1, corr(ln(quantity), discount_pct) ** 2, NULL)
        AS r_squared
FROM eligible_lines
LEFT JOIN product_members USING (product_key)
WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 1
GROUP BY category
