"""Intermediate tables and small sides of joins."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F

from strata.session import checkpoint_dir

#: Bytes of rows up to which one side of a join may be copied to all executors.
SMALL_BYTES = 32_000_000


def saved(df: DataFrame) -> DataFrame:
    """Write a table that several steps read to the shared checkpoint folder, where it stays.

    Unlike a checkpoint it is compressed, and each step reads only its columns.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a table of fixed-width rows for a broadcast if it is small, and leave the join to Spark otherwise."""
    return F.broadcast(df) if df.count() * row_bytes <= SMALL_BYTES else df


def set_aside(documents: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Rename all columns but ``doc_id`` and ``text``, so that none is taken for one that an operator makes.

    Also gives the columns that bring the old names back.
    """
    new = {name: name if name in ("doc_id", "text") else f"own_{name}" for name in documents.columns}
    return documents.withColumnsRenamed(new), [F.col(f"`{after}`").alias(before) for before, after in new.items()]
