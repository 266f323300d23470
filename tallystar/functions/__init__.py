"""Column expressions built only from Spark built-in functions, so no rows are serialized to Python."""
