"""Access to the staged tables as a folder of Parquet files.

Staged tables are read by name from a folder given by the caller, one
``<name>.parquet`` file or directory per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGED_TABLES = (
    "market_snapshots",
    "coin_listings",
    "coin_registry",
    "global_snapshots",
    "trending_snapshots",
    "book_works",
    "job_runs",
    "api_responses",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read staged table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"
