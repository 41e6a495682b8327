"""Structured Streaming ingest of landed API responses."""
