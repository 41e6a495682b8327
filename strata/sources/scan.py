"""Parameterised SQL scans.

Parameters are bound as values through Spark SQL's named parameter
markers, never spliced into the query text; the coin and time filters are
pushed down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COIN_WINDOW_SQL = """
SELECT id, coin_id, symbol, name, current_price, market_cap, market_cap_rank, total_volume,
       last_updated, _extracted_at, _loaded_at
FROM {snapshots}
WHERE coin_id = :coin AND last_updated >= :start AND last_updated < :stop
"""


def sql_scan(spark: SparkSession, query: str, params: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run ``query`` with named parameters (``:name``) and DataFrame references (``{name}``)."""
    return spark.sql(query, args=params or {}, **frames)


def coin_window(spark: SparkSession, snapshots: DataFrame, coin: str, start, stop) -> DataFrame:
    """Snapshots of one coin (exact match) with ``start <= last_updated < stop``."""
    return sql_scan(spark, COIN_WINDOW_SQL, {"coin": coin, "start": start, "stop": stop}, snapshots=snapshots)


# Reference SQL (DuckDB) of the coin-window scan with the jobs' parameters.
COIN_WINDOW_ORACLE_SQL = """
SELECT id, coin_id, symbol, name, current_price, market_cap, market_cap_rank, total_volume,
       last_updated, _extracted_at, _loaded_at
FROM market_snapshots
WHERE coin_id = 'aurelia' AND last_updated >= TIMESTAMPTZ '2026-02-01 00:00:00+00'
  AND last_updated < TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table (or a parenthesised query with an alias) over JDBC.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries run in parallel by executors;
    filters and column selections on the result are pushed into them.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
