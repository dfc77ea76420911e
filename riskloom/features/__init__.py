"""Data cleaning and feature engineering for the customer table."""
