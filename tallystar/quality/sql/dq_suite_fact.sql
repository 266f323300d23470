SELECT * FROM validate_star_schema WHERE table_name = 'fact_sales'
