"""Declared schemas of the raw source tables and the warehouse, and typed readers."""
