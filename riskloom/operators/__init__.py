"""Skew-resistant joins, ranks, quantiles, splits and metrics."""
