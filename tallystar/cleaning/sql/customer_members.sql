-- The first row of each customer key.
SELECT DISTINCT ON (customer_key) * FROM clean_dim_customer WHERE customer_key IS NOT NULL ORDER BY source_row
