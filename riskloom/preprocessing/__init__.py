"""Imputation, scaling and encoding, fitted on training data and applied to any batch."""
