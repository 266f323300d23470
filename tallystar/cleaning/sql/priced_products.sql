-- The first row of each product that has both prices.
SELECT DISTINCT ON (product_key) * FROM clean_dim_product ORDER BY source_row
