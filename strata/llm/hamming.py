"""Links between 64-bit fingerprints at a small Hamming distance.

Two fingerprints that differ in at most r bits agree on two of r + 2 blocks of
bits.  So fingerprints meet in a bucket for each pair of blocks, and only
buckets with company are searched.

A bucket is searched with a BK-tree: a node's children are keyed by their
distance to it, and a search for everything within r of a fingerprint at
distance d from a node follows the edges from d - r to d + r only.  The trees
of a partition are built and searched level by level as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Fingerprints and nodes compared at a time, which bounds a task's memory.
PAIRS_AT_ONCE = 4_000_000
#: Rows gathered before the complete buckets among them are searched.
ROWS_AT_ONCE = 500_000


class BKForest:
    """One BK-tree for each bucket of fingerprints; ``buckets`` must be in order."""

    def __init__(self, values: np.ndarray, buckets: np.ndarray) -> None:
        self.values = values.view(np.uint64)
        n = len(values)
        first = np.concatenate([[True], buckets[1:] != buckets[:-1]])
        #: The root of every value's tree.
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        parent, edge = np.full(n, -1), np.zeros(n, np.int64)
        falling, at = np.flatnonzero(~first), self.root[~first]
        while len(falling):
            distance = np.bitwise_count(self.values[falling] ^ self.values[at]).astype(np.int64)
            # The first value to arrive at an empty place becomes its node; the others fall on.
            place, arrived, where = np.unique(at * 65 + distance, return_index=True, return_inverse=True)
            node = falling[arrived]
            parent[node], edge[node] = place // 65, place % 65
            on = np.ones(len(falling), bool)
            on[arrived] = False
            falling, at = falling[on], node[where[on]]
        self.children = np.flatnonzero(parent >= 0)
        place = parent[self.children] * 65 + edge[self.children]
        order = np.argsort(place, kind="stable")
        self.children, self.places = self.children[order], place[order]

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions whose values differ in at most ``radius`` bits, in parts."""
        waiting = [(np.arange(len(self.values)), self.root)]
        while waiting:
            query, node = waiting.pop()
            if len(query) > PAIRS_AT_ONCE:
                half = len(query) // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            close = (distance <= radius) & (query != node)
            if close.any():
                yield query[close], node[close]
            low = np.searchsorted(self.places, node * 65 + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(self.places, node * 65 + np.minimum(distance + radius, 64), "right")
            counts = high - low
            if total := int(counts.sum()):
                child = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(total)
                waiting.append((np.repeat(query, counts), self.children[child]))


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of a[i] and b[i]; ``label`` maps each position to the first of its group."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (onward := label[label]).tobytes() != label.tobytes():
            label[:] = onward


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect whatever fingerprints within ``radius`` bits connect.

    ``fingerprints`` has one column of distinct longs.  Of a bucket's links just
    enough are returned to hold its groups together: one for each value at most,
    so large groups of near copies don't multiply.
    """
    if not 0 <= radius <= 6:
        raise ValueError("radius must be from 0 to 6 bits")
    (name,) = fingerprints.columns
    count = radius + 2
    edges = [64 * i // count for i in range(count + 1)]
    block = [
        F.shiftrightunsigned(F.col(name), edges[i]).bitwiseAND(F.lit((1 << edges[i + 1] - edges[i]) - 1))
        for i in range(count)
    ]
    buckets = F.array(*[
        F.lit(number << 58).bitwiseOR(F.shiftleft(block[i], 29)).bitwiseOR(block[j])
        for number, (i, j) in enumerate(combinations(range(count), 2))
    ])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, value = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def search(bucket: np.ndarray, value: np.ndarray) -> Iterator[pa.RecordBatch]:
            same = bucket[1:] == bucket[:-1]
            company = np.concatenate([same, [False]]) | np.concatenate([[False], same])
            bucket, value = bucket[company], value[company]
            if len(value):
                label = np.arange(len(value))
                for a, b in BKForest(value, bucket).near(radius):
                    join_labels(label, a, b)
                linked = label != np.arange(len(value))
                yield pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[label[linked]])], ["a", "b"])

        for batch in batches:
            bucket = np.concatenate([bucket, np.asarray(batch.column("bucket"))])
            value = np.concatenate([value, np.asarray(batch.column("value"))])
            if len(bucket) >= ROWS_AT_ONCE and bucket[0] != bucket[-1]:
                whole = np.searchsorted(bucket, bucket[-1])
                yield from search(bucket[:whole], value[:whole])
                bucket, value = bucket[whole:], value[whole:]
        yield from search(bucket, value)

    return (
        fingerprints.select(F.explode(buckets).alias("bucket"), F.col(name).alias("value"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(links, "a long, b long")
    )
