-- The first row of each region key.
SELECT DISTINCT ON (region_key) * FROM clean_dim_region WHERE region_key IS NOT NULL ORDER BY source_row
