"""Composed jobs: ingest loaders, warehouse refresh and exploration workloads."""
