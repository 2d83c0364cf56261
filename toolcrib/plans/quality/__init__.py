"""Pre-load data quality checks for item records."""
