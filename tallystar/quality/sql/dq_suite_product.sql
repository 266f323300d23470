SELECT * FROM validate_star_schema WHERE table_name = 'dim_product'
