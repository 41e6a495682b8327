"""Session helpers: time zone, checkpoint folder and scratch locations."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Prepare a session for the jobs: UTC time zone and last-wins JSON keys.

    Dates derived from timestamps (calendar keys, extraction days) are UTC
    dates everywhere in this library.  JSON objects with a repeated key
    keep the last value, in the JVM parser as in the canonical text.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage with ``DataFrame.checkpoint``.

    The cluster names it in ``spark.checkpoint.dir``.  Only where that is
    unset (a local session) is a folder under the SQL warehouse chosen.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        conf = f"{base}/_strata_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used before overwriting a table the result was computed from, and before
    deriving numbers from a sampled (range) partitioning.
    """
    checkpoint_dir(df.sparkSession)
    # Persisting first lets the checkpoint write reuse the computed rows
    # instead of computing them a second time.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def run_token() -> str:
    """A short unique token naming the databases of one run."""
    return uuid.uuid4().hex[:10]


def scale_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024, cores: int | None = None) -> dict:
    """Spark settings sized for a run over ``input_bytes`` of staged data.

    Shuffle partitions target ``partition_bytes`` each (at least two waves of
    ``cores`` tasks when given), file splits are read at the same size, and
    adaptive execution coalesces small partitions, splits skewed joins and
    converts joins to broadcasts after measuring sizes.
    """
    partitions = max(1, -(-input_bytes // partition_bytes))
    if cores:
        partitions = max(partitions, 2 * cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict) -> SparkSession:
    """Set runtime SQL settings on a session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark
