"""Operators: cleaning, record reshaping, loading, warehouse, views and profiling."""
