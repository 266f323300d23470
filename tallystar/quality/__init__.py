"""Data quality checks, the quality gate built on them, and quarantining of invalid rows."""
