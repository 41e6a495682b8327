"""Nearest neighbours by an adaptive scan of inverted lists.

Vectors are scaled to length one, rotated at random and filed under their
nearest centroid.  A query scans the lists of its nearest centroids a block of
columns at a time.  After a rotation every block holds a fair sample of a
distance, so a partial distance tells, at a chosen confidence, that a candidate
can't be among the nearest, and the candidate is abandoned there.

Lists are joined with the queries that probe them, in pieces of bounded size, and
the best of each piece are merged.  Equal vectors can only differ in their ids,
so of any number of them just as many are filed as one query can return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Rows (chosen by a hash) that centroids are fitted on.
SAMPLE_ROWS = 20_000
#: Vectors per list on average, the share of lists that a query probes, and vectors per piece of a list.
LIST_ROWS, PROBED_SHARE, PIECE_ROWS = 400, 0.75, 20_000
#: Columns of a block, and how many standard errors a partial distance must lie beyond the limit.
BLOCK_COLUMNS, ERRORS = 16, 2.1


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_centroids(vectors: np.ndarray, lists: int, turns: int = 8) -> np.ndarray:
    """Spherical k-means over unit vectors."""
    random = np.random.default_rng(7)
    centroids = vectors[random.permutation(len(vectors))[:lists]]
    for _ in range(turns):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centroids = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centroids)
    return centroids


def scan(query: np.ndarray, candidates: np.ndarray, nearest: int, errors: float = ERRORS) -> np.ndarray:
    """Positions of candidates that may be among the ``nearest``, by squared distance of rotated unit vectors."""
    width = len(query)
    first = min(len(candidates), max(64, 4 * nearest))
    start = ((candidates[:first] - query) ** 2).sum(axis=1)
    if first == len(candidates):
        return np.arange(first)
    limit = np.partition(start, nearest - 1)[nearest - 1]
    left, partial = np.arange(first, len(candidates)), np.zeros(len(candidates) - first)
    for column in range(0, width, BLOCK_COLUMNS):
        block = slice(column, column + BLOCK_COLUMNS)
        partial = partial + ((candidates[left, block] - query[block]) ** 2).sum(axis=1)
        seen = min(width, column + BLOCK_COLUMNS)
        slack = 1 + errors / np.sqrt(seen) if seen < width else 1 + 1e-9
        near = partial * (width / seen) <= limit * slack * slack
        left, partial = left[near], partial[near]
    return np.concatenate([np.flatnonzero(start <= limit * (1 + 1e-9)), left])


def nearest_vectors(
    vectors: DataFrame, is_query: Column, nearest: int = 5, probed_share: float = PROBED_SHARE
) -> DataFrame:
    """The ``nearest`` other rows by cosine for every row that ``is_query`` selects.

    ``vectors`` needs ``vec_id`` and ``embedding``, all of one width.  Gives
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the cosine in double
    precision); ties go to the smaller ``vec_id``.  Vectors that are null, zero or
    hold null or non-finite components take no part, nor do rows without an id.
    Of rows that repeat an id and its vector one counts.
    """
    spark = vectors.sparkSession
    valid = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query")
    )
    count = valid.count()
    same = Window.partitionBy("embedding").orderBy("vec_id")
    # One more than asked for, as a query is no neighbour of its own.
    filed = valid.select("vec_id", "embedding").distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= nearest + 1)
    queries = valid.where("is_query").select("vec_id", "embedding").distinct()
    sample = valid.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = unit(np.asarray(sample.flatten()).reshape(len(sample), -1))
    # Lists grow with the root of the rows beyond the sample, so that centroids stay few.
    lists = max(1, min(round(count / LIST_ROWS), len(known) // 40))
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(known.shape[1],) * 2))[0]
    shared = spark.sparkContext.broadcast((fit_centroids(known @ rotation, lists), rotation))
    probes = max(1, int(np.ceil(lists * probed_share)))

    def file(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
        centroids, turn = shared.value
        for batch in batches:
            column = batch.column("embedding")
            if len(batch):
                near = unit(np.asarray(column.flatten()).reshape(len(batch), -1)) @ turn @ centroids.T
                chosen = np.argsort(-near, axis=1, kind="stable")[:, :most]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), column, pa.array(chosen.astype(np.int32).tolist(), pa.list_(pa.int32()))],
                    ["vec_id", "embedding", "lists"],
                )

    filed_as = "vec_id long, embedding array<double>, lists array<int>"
    pieces = max(1, -(-count // (lists * PIECE_ROWS)))
    candidates = (
        filed.select("vec_id", "embedding").mapInArrow(lambda batches: file(batches, 1), filed_as)
        .select(F.col("lists")[0].alias("list"), F.pmod(F.xxhash64("vec_id"), F.lit(pieces)).alias("piece"), "vec_id", "embedding")
    )
    # Equal queries are searched once.
    asked = queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    probing = (
        asked.select("vec_id", "embedding").mapInArrow(lambda batches: file(batches, probes), filed_as)
        .select(F.explode("lists").alias("list"), "vec_id", "embedding")
        .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pieces - 1).cast("long"))))
        .select("list", "piece", "vec_id", "embedding")
    )

    def search(asking: pa.Table, there: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(asking) and len(there):
            turn = shared.value[1]
            ids = np.asarray(there["vec_id"])
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            plain = np.asarray(there["embedding"].combine_chunks().flatten()).reshape(len(ids), -1)[order]
            turned = unit(plain) @ turn
            own = np.asarray(asking["embedding"].combine_chunks().flatten()).reshape(len(asking), -1)
            for asked_id, query, rotated in zip(np.asarray(asking["vec_id"]), own, unit(own) @ turn):
                left = scan(rotated, turned, nearest + 1)
                near = plain[left]
                scores = (near * query).sum(axis=1) / (np.sqrt((near * near).sum(axis=1)) * np.sqrt((query * query).sum()))
                best = np.lexsort((ids[left], -scores))[: nearest + 1]
                found.append((np.full(len(best), asked_id), ids[left][best], scores[best]))
        columns = [np.concatenate(column) for column in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["asked", "vec_id", "score"])

    found = probing.groupBy("list", "piece").cogroup(candidates.groupBy("list", "piece")).applyInArrow(
        search, "asked long, vec_id long, score double"
    )
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= nearest + 1)
    alike = queries.withColumnRenamed("vec_id", "query_id").join(asked.withColumnRenamed("vec_id", "asked"), "embedding")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        alike.select("query_id", "asked").join(found.drop("n"), "asked")
        .where("query_id != vec_id")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )
