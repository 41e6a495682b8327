"""Connected components of links, by joins and aggregates alone.

Stars are contracted in turns: every node points its larger neighbours at its
smallest one, then its smaller neighbours at the smallest.  The number of turns
grows with the logarithm of the nodes, also for long chains.  No node's links
are gathered in one place: minima are aggregated before they are shuffled, and
adaptive execution splits the joins of busy nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from strata.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node (``node``) the smallest node it can reach (``component``).

    ``links`` has two columns of node ids (long), in any order and direction.
    Repeated links, loops and null ends don't matter; nodes without a link to
    another node are not in the result.
    """
    a, b = links.columns
    edges = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
        )).alias("e")).select("e.*").where("u != v").distinct()
        edges = materialize(small)
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
            ).distinct()
        before = after
