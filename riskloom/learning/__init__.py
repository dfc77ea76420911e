"""Distributed model training, hyperparameter tuning and feature selection with Spark ML."""
