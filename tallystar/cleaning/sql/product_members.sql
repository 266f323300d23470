-- The first row of each product key, priced or not.
SELECT DISTINCT ON (product_key) * FROM dim_product WHERE product_key IS NOT NULL ORDER BY source_row
