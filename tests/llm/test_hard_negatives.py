"""Hard negatives against scores of all pairs, on random vectors with ties and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.llm.hard_negatives import encode, intervals, mine_hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, block int, codes string"


def clustered(rows: int, width: int, seed: int) -> np.ndarray:
    r = np.random.default_rng(seed)
    return (r.normal(size=(5, width))[r.integers(0, 5, rows)] + r.normal(size=(rows, width))).astype(np.float32)


def plainly(rows) -> list[tuple]:
    found = []
    rows = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows]
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(other @ vector), i, own) for i, other, own in rows if i != anchor and len(other) == len(vector))
        negatives = [(i, -s) for s, i, own in scored if own != label]
        for score, positive in [(-s, i) for s, i, own in scored if own == label][:5]:
            band = [(i, s) for i, s in negatives if 30 * score <= 100 * s <= 90 * score][:10]
            found += [(anchor, positive, n, i, score, s) for n, (i, s) in enumerate(band, 1)]
    return sorted(found)


def test_equals_scoring_every_pair(spark):
    vectors = clustered(400, 24, 1)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    rows += [(1000 + i, v.tolist(), i % 2) for i, v in enumerate(clustered(30, 70, 2))]
    odd = [(2000, None, 1), (2010, [], 1), (2020, [float("nan")] * 24, 1), (2030, [None] * 24, 1), (2040, [1.0] * 24, None), (None, [1.0] * 24, 1)]
    # A row repeated in full counts once; all-zero vectors score 0 with everything.
    rows.append((3000, [0.0] * 24, 1))
    table = spark.createDataFrame([(*row, 0, "") for row in [*rows, *odd, rows[7]]], COLUMNS)
    assert sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == plainly(rows)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_intervals_hold_every_score_and_rule_out_most_rows():
    vectors = np.floor(256 * clustered(300, 64, 3)).astype(int)
    low, high = intervals(vectors[:20], *encode(vectors))
    scores = vectors[:20] @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    fifth = np.sort(low, axis=1)[:, -5:-4]
    assert (high < fifth).mean() > 0.5
