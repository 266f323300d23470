-- The first row of each date key.
SELECT * FROM clean_dim_date WHERE date_key IS NOT NULL
