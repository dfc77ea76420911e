"""Loan-default features, models and scoring on Apache Spark."""
