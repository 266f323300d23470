SELECT * FROM validate_star_schema WHERE table_name IN ('dim_customer', 'dim_employee', 'dim_region')
