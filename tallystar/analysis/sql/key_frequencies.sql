-- The number of eligible lines of every customer, product, rep and location.
SELECT column_name, key_value, count(*) AS line_count, (SELECT count(*) FROM eligible_lines) AS total_lines
FROM eligible_lines UNPIVOT (key_value FOR column_name IN (customer_key, product_key, employee_key, region_key))
GROUP BY column_name, key_value
