"""Batch jobs. Each takes a SparkSession and the source data directory, and returns a DataFrame."""
