"""Column profiling and data quality checks for the raw sources."""
