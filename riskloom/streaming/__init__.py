"""Structured Streaming jobs that load, enrich and score records as they arrive."""
