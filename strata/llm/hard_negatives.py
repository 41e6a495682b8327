"""Hard negatives for contrastive training, exact, found through one-bit codes.

Integer vectors are rotated at random and coded by the signs of their components:
the code stands for a direction, and its alignment says how far the vector goes
that way.  What is left is coded in the same way, a few times over, and the length
of the last rest is stored.  Counting common bits of a code and an anchor's bit
planes estimates a score; the stored length bounds the estimate's error by the
Cauchy-Schwarz inequality.  So every score has a sure interval, and only vectors
whose interval may count are scored in integers.

Anchors meet all rows in blocks of bounded size, once for their positives and once
for their negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.llm.storage import saved

#: One-bit codes of a vector, and bits of an anchor's components.
CODES, PLANES = 4, 7
#: Most rows of a block, on both sides, and anchors compared at a time.
BLOCK_ROWS, ANCHOR_ROWS, AT_ONCE = 65_536, 65_536, 32
#: A product of two vectors must stay in 64 bits, and each component in 32.
LARGEST = 2**31 - 1

CODED = "vec_id long, label int, is_anchor boolean, width int, vector binary, codes binary, lengths binary"


def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(23).normal(size=(width, width)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    missing = -bits.shape[-1] % 64
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, missing)])
    return np.packbits(padded, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (row, code, word) and lengths: each code's alignment, the coded part's length and the rest's."""
    turned = vectors.astype(np.float64) @ rotation(vectors.shape[1])
    rest, codes, lengths = turned, [], []
    for _ in range(CODES):
        signs = rest >= 0
        direction = np.where(signs, 1.0, -1.0) / np.sqrt(vectors.shape[1])
        aligned = (rest * direction).sum(axis=1)
        rest = rest - aligned[:, None] * direction
        codes.append(packed(signs))
        lengths.append(aligned)
    lengths += [np.sqrt(((turned - rest) ** 2).sum(axis=1)), np.sqrt((rest**2).sum(axis=1))]
    return np.stack(codes, axis=1), np.stack(lengths, axis=1)


def intervals(anchors: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sure lower and upper bounds of every anchor's score with every coded vector."""
    width = anchors.shape[1]
    turned = anchors.astype(np.float64) @ rotation(width)
    least = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - least) / (2**PLANES - 1), 1e-12)
    levels = np.rint((turned - least) / step).astype(np.uint8)
    kept = least + step * levels
    planes = [packed((levels >> bit & 1).astype(bool)) for bit in range(PLANES)]
    estimate = np.zeros((len(anchors), len(codes)))
    for number in range(codes.shape[1]):
        code = codes[:, number]
        ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
        common = np.zeros(estimate.shape, np.int32)
        for bit, plane in enumerate(planes):
            for word in range(code.shape[1]):
                common += np.bitwise_count(plane[:, word, None] & code[None, :, word]).astype(np.int32) << bit
        # Components under a one count as they are, all others with their sign turned.
        product = 2 * (least * ones + step * common) - kept.sum(axis=1, keepdims=True)
        estimate += product * (lengths[:, number] / np.sqrt(width))
    size = np.sqrt((turned**2).sum(axis=1, keepdims=True))
    lost = np.sqrt(((turned - kept) ** 2).sum(axis=1, keepdims=True))
    # The last term covers rounding.
    error = size * lengths[:, -1] + lost * lengths[:, -2] + 1e-9 * size * (lengths[:, -2] + lengths[:, -1]) + 1e-6
    return estimate - error, estimate + error


def exact(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Integer scores; in double precision where every sum fits it."""
    if not len(vectors) or float(np.abs(vectors).max()) * float(np.abs(anchor).max()) * len(anchor) < 2**53:
        return (vectors.astype(np.float64) @ anchor.astype(np.float64)).astype(np.int64)
    scores = [sum(int(a) * int(b) for a, b in zip(row, anchor)) for row in vectors]
    return np.array(scores, np.int64)


class Block:
    """Coded vectors of one width."""

    def __init__(self, table: pa.Table) -> None:
        rows, width = len(table), table["width"][0].as_py()
        self.ids, self.labels = np.asarray(table["vec_id"]), np.asarray(table["label"])
        self.vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), "<i4").reshape(rows, width)
        self.codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint64).reshape(rows, CODES, -1)
        self.lengths = np.frombuffer(b"".join(table["lengths"].to_pylist()), np.float64).reshape(rows, CODES + 2)


def at_least(bounds: np.ndarray, count: int) -> float:
    """A score that ``count`` vectors surely reach."""
    return np.partition(bounds, len(bounds) - count)[len(bounds) - count] if len(bounds) >= count else -np.inf


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in CODED.split(", ")]
    for batch in batches:
        widths = np.diff(np.asarray(batch["embedding"].offsets))
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            plain = np.asarray(part["embedding"].flatten(), np.float64).reshape(len(part), width)
            scaled = np.floor(256 * plain)
            if np.abs(scaled).max(initial=0) > LARGEST:
                raise ValueError("a vector's component is too large to be scored in 64-bit integers")
            vectors = scaled.astype("<i4")
            codes, lengths = encode(vectors)
            binary = [pa.array([row.tobytes() for row in values], pa.binary()) for values in (vectors, codes, lengths)]
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"], part["label"], part["is_anchor"], pa.array(np.full(len(part), width, np.int32)), *binary], names
            )


def find_positives(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """The best ``count`` rows of a block that share an anchor's label."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(anchors) and len(rows):
        asking, block = Block(anchors), Block(rows)
        for label in np.unique(asking.labels):
            alike = np.flatnonzero(block.labels == label)
            own = np.flatnonzero(asking.labels == label)
            for start in range(0, len(own) if len(alike) else 0, AT_ONCE):
                part = own[start : start + AT_ONCE]
                low, high = intervals(asking.vectors[part], block.codes[alike], block.lengths[alike])
                for anchor, least, most in zip(part, low, high):
                    other = block.ids[alike] != asking.ids[anchor]
                    near = alike[other & (most >= at_least(least[other], count))]
                    scores = exact(block.vectors[near], asking.vectors[anchor])
                    best = _first(block.ids[near], scores, count)
                    found.append((np.full(len(best), asking.ids[anchor]), block.ids[near][best], scores[best]))
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def find_negatives(anchors: pa.Table, rows: pa.Table, count: int, band: tuple[int, int]) -> pa.Table:
    """Per anchor and positive, the best ``count`` rows of a block with another label and a score in the band."""
    found: list[tuple[np.ndarray, ...]] = []
    if len(anchors) and len(rows):
        asking, block = Block(anchors), Block(rows)
        positives = anchors["positives"].to_pylist()
        for start in range(0, len(anchors), AT_ONCE):
            part = range(start, min(start + AT_ONCE, len(anchors)))
            low, high = intervals(asking.vectors[start : start + AT_ONCE], block.codes, block.lengths)
            for anchor, least, most in zip(part, low, high):
                other = block.labels != asking.labels[anchor]
                # In whole numbers: band[0] % of the positive's score, rounded up, to band[1] %, rounded down.
                bands = [(p, -(-band[0] * p["score"] // 100), band[1] * p["score"] // 100) for p in positives[anchor]]
                wanted = np.zeros(len(other), bool)
                for _, bottom, top in bands:
                    sure = least[other & (least >= bottom) & (most <= top)]
                    wanted |= (most >= max(bottom, at_least(sure, count))) & (least <= top)
                near = np.flatnonzero(wanted & other)
                scores = exact(block.vectors[near], asking.vectors[anchor])
                for positive, bottom, top in bands:
                    inside = np.flatnonzero((scores >= bottom) & (scores <= top))
                    best = inside[_first(block.ids[near[inside]], scores[inside], count)]
                    ids = (asking.ids[anchor], positive["id"], positive["score"])
                    found.append((*(np.full(len(best), value) for value in ids), block.ids[near[best]], scores[best]))
    return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(column) for column in zip(*found)] if found else [[]] * len(names)
    return pa.table([pa.array(column, pa.int64()) for column in columns], names)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90)
) -> DataFrame:
    """Rows of other labels that score almost as high with an anchor as its best rows of the same label.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.  Components are
    scaled by 256 and rounded down; a score is their integer inner product, and
    ties go to the smaller ``vec_id``.  Each anchor's positives are its best rows
    of the same label and another id.  Per anchor and positive the best negatives
    come back whose score is ``band`` percent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``,
    ``negative_score``.  Rows take no part without an id, label or vector, or with
    a null or non-finite component; vectors are compared with those of their own
    width; of rows repeated in full one counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    source = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.col("embedding").cast("array<double>"), usable.alias("usable"),
    )
    rows = saved(source.where("usable").drop("usable").distinct().mapInArrow(encode_rows, CODED))
    counts = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    # Small tables are split as well, so that all cores take part.
    blocks = max(1, -(-counts[0] // BLOCK_ROWS), min(2 * cores, counts[0] // 2048))
    groups = max(1, -(-counts[1] // ANCHOR_ROWS))

    def numbered(most: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(most - 1)))

    def dealt(most: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(most)).cast("int")

    keys = ["width", "group", "block"]
    columns = ["vec_id", "label", "width", "vector", "codes", "lengths"]
    there = rows.select(*columns, dealt(blocks).alias("block"), numbered(groups).alias("group")).groupBy(*keys)
    anchors = rows.where("is_anchor").select(*columns, dealt(groups).alias("group"))

    same = anchors.withColumn("block", numbered(blocks)).groupBy(*keys).cogroup(there).applyInArrow(
        lambda asking, block: find_positives(asking, block, positives), "anchor_id long, positive_id long, positive_score long"
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (
        same.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
        .groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    )
    asking = saved(anchors.join(chosen, anchors["vec_id"] == chosen["anchor_id"]).drop("anchor_id"))
    others = asking.withColumn("block", numbered(blocks)).groupBy(*keys).cogroup(there).applyInArrow(
        lambda asked, block: find_negatives(asked, block, negatives, band),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        others.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
