"""Declared schemas and readers for the source tables and for uploaded files."""
