"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so their tokens are aligned by the places
where they end.  The ends of both are merged along a merge path: binary searches
on diagonals divide the merge into pieces of equal work that know nothing of each
other, each piece gives the ends that both have, and ends and groups that span a
border are put together afterwards.

How often two ids end together is counted over the whole corpus.  Each part of
the corpus sends its distinct pairs once, however often they occur there, and gets
their counts back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.storage import saved
from strata.llm.words import gather, parts

#: Ends of both tokenizers in a piece of the merge, and bytes of text in a part.
PIECE_ENDS, PART_BYTES = 65_536, 4_000_000

#: White space around a space: such a run is cut by its length, so a text that has one is encoded whole.
_RUN = re.compile(r"\s \s")

ALIGNED = (
    "part long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary, "
    "pairs array<long>, counts array<long>"
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

_encoders: dict[bytes, "PairEncoder"] = {}


class Stream(NamedTuple):
    """Token ids of texts in a row; text i has ``ids[starts[i]:starts[i + 1]]``."""

    ids: np.ndarray
    starts: np.ndarray


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable bytes as they are, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class PairEncoder:
    """Encodes a space and a text with a byte-level tokenizer (A) and a sentence-piece model (B)."""

    def __init__(self, definition: str, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition)
        # Special tokens that a text spells out are plain text.
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        plain = {i: bytes(letters[c] for c in token) for token, i in self.a.get_vocab().items() if all(c in letters for c in token)}
        self.bytes_a = pa.array([plain.get(i, b"") for i in range(max(plain) + 1)], pa.binary())
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = pa.array(
            [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.binary()
        )
        #: Whether a piece joins text across a space; without such pieces words are encoded on their own.
        self.crosses = any(re.search("[^▁]▁", p) for p in pieces)

    def words(self, text: str) -> list[str]:
        """Parts of a text whose tokens don't depend on what surrounds them, without the space before each."""
        if self.crosses or text[0] == " " or text[-1] == " " or "  " in text or _RUN.search(text):
            return [text]
        return text.split(" ")

    def encode(self, texts: list[str]) -> tuple[Stream, Stream]:
        """Both token streams; a text that either tokenizer changes has no tokens."""
        known: dict[str, int] = {}
        held = [[known.setdefault(word, len(known)) for word in self.words(text)] if text else [] for text in texts]
        words = list(known)
        expected = [b" " + word.encode() for word in words]
        by_word = [
            self._ids([encoding.ids for encoding in self.a.encode_batch_fast([" " + word for word in words], add_special_tokens=False)]),
            self._ids(self.b.encode(words, num_threads=1)),
        ]
        kept = np.ones(len(words), bool)
        for (ids, starts), table in zip(by_word, (self.bytes_a, self.bytes_b)):
            spelled = table.take(pa.array(ids))
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(spelled), dtype=np.int64)])
            whole = spelled.buffers()[2].to_pybytes() if len(ids) else b""
            edges = ends[starts].tolist()
            kept &= np.fromiter((whole[s:e] == word for s, e, word in zip(edges, edges[1:], expected)), bool, len(words))
        codes = [row if kept[row].all() else [] for row in (np.array(row, np.int64) for row in held)]
        first = np.concatenate([[0], np.cumsum([len(row) for row in codes])])
        codes = np.concatenate(codes).astype(np.int64) if len(codes) else np.zeros(0, np.int64)
        streams = []
        for ids, starts in by_word:
            lengths = np.diff(starts)[codes]
            streams.append(Stream(gather(ids, starts[:-1][codes], lengths), np.concatenate([[0], np.cumsum(lengths)])[first]))
        return streams[0], streams[1]

    @staticmethod
    def _ids(encoded: list[list[int]]) -> Stream:
        starts = np.concatenate([[0], np.cumsum([len(ids) for ids in encoded], dtype=np.int64)]).astype(np.int64)
        return Stream(np.fromiter((i for ids in encoded for i in ids), np.int64, int(starts[-1])), starts)


def merge_path(a: np.ndarray, b: np.ndarray, piece: int) -> np.ndarray:
    """How many of the ascending ``a`` lie before each border of the pieces; equal values count ``a`` first."""
    borders = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, borders - len(b)), np.minimum(borders, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        taken = a[np.where(open_, middle, 0)] <= b[np.where(open_, borders - 1 - middle, 0)]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return np.stack([low, borders - low])


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Places in the ascending ``a`` and ``b`` of the values that both have."""
    borders = merge_path(a, b, piece).T if len(a) and len(b) else np.zeros((1, 2), np.int64)
    found = []
    for (i, j), (i_end, j_end) in zip(borders, borders[1:]):
        if i and j < len(b) and a[i - 1] == b[j]:
            # The border parts two equal ends.
            found.append(([i - 1], [j]))
        own, other = a[i:i_end], b[j:j_end]
        place = np.searchsorted(own, other)
        shared = np.flatnonzero(place < len(own))
        shared = shared[own[place[shared]] == other[shared]]
        found.append((i + place[shared], j + shared))
    return tuple(np.concatenate([np.asarray(side, np.int64) for side in sides]) for sides in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def separated(size: int) -> pa.Array:
    """Every id in decimal before a comma, then every id before a bar, then every id before a semicolon."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)])


class Aligned(NamedTuple):
    links: np.ndarray
    #: Per text the place of its first link, with the total last.
    starts: np.ndarray
    digests: list[str]


def align(encoder: PairEncoder, a: Stream, b: Stream) -> Aligned:
    """Link the tokens of both streams that end together; a link holds both ids."""
    ends_a, ends_b = (
        np.cumsum(np.asarray(pc.binary_length(table), np.int64)[stream.ids])
        for table, stream in ((encoder.bytes_a, a), (encoder.bytes_b, b))
    )
    # Texts end alike in both streams, so groups never span two texts.
    last_a, last_b = common_ends(ends_a, ends_b)
    links = a.ids[last_a] << 32 | b.ids[last_b]
    starts = np.searchsorted(last_a, a.starts)
    # Written group by group: each token moves behind the other stream's tokens of the groups before it.
    size = max(len(encoder.bytes_a), len(encoder.bytes_b))
    order = np.empty(len(a.ids) + len(b.ids), np.int64)
    closed_a, closed_b = np.append(-1, last_a), np.append(-1, last_b)
    place_a = np.arange(len(a.ids)) + np.repeat(closed_b[:-1] + 1, np.diff(closed_a))
    place_b = np.arange(len(b.ids)) + np.repeat(closed_a[1:] + 1, np.diff(closed_b))
    order[place_a], order[place_b] = a.ids, b.ids
    order[place_a[last_a]] += size
    order[place_b[last_b]] += 2 * size
    written = _written(size).take(pa.array(order))
    edges = np.frombuffer(written.buffers()[1], np.int32)[: len(order) + 1][a.starts + b.starts].tolist() if len(order) else [0] * len(a.starts)
    text = memoryview(written.buffers()[2]) if len(order) else b""
    digests = [hashlib.sha256(text[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(edges, edges[1:])]
    return Aligned(links, starts, digests)


_texts: dict[int, pa.Array] = {}


def _written(size: int) -> pa.Array:
    if size not in _texts:
        _texts[size] = separated(size)
    return _texts[size]


def _encoder(shared: Broadcast) -> PairEncoder:
    """This worker's encoder of a shared pair of tokenizers; kept between tasks."""
    definition, model = shared.value
    key = hashlib.sha256(definition.encode() + model).digest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PairEncoder(definition, model)
    return _encoders[key]


def align_tokenizers(documents: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a sentence-piece model (B) fit together in every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are left out.  A
    group is a shortest run of A and B tokens over the same bytes, and its last
    tokens are linked.  Per document: ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, ``n_best`` (links to the A id that the B id is linked with most
    often in all documents, ties included), ``count_sum`` (over its links, how
    often their ids are linked in all documents) and ``groups_sha256``, the hash
    of the groups as text (``a1,a2|b1;a3|b2``).  A text that is null or empty, or
    that a tokenizer changes, has zeros and an empty hash.  Repeated rows are kept.
    """
    with open(byte_level_path, encoding="utf-8") as definition, open(piece_path, "rb") as model:
        shared = documents.sparkSession.sparkContext.broadcast((definition.read(), model.read()))
    names = [field.split()[0] for field in ALIGNED.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in parts(batch, most=PART_BYTES):
                a, b = (encoder := _encoder(shared)).encode([text or "" for text in part.column("text").to_pylist()])
                aligned = align(encoder, a, b)
                # Links are kept as places among the part's distinct pairs.
                pairs, places, counts = np.unique(aligned.links, return_inverse=True, return_counts=True)
                places, rows = places.astype("<u4"), len(part)
                columns = [
                    pa.array(np.full(rows + 1, number)),
                    pa.concat_arrays([part.column("doc_id"), pa.nulls(1, pa.int64())]),
                    *(pa.array([*np.diff(starts).tolist(), None], pa.int64()) for starts in (a.starts, b.starts, aligned.starts)),
                    pa.array([*aligned.digests, None]),
                    pa.array([*(places[s:e].tobytes() for s, e in zip(aligned.starts, aligned.starts[1:])), None], pa.binary()),
                    *(pa.concat_arrays([pa.nulls(rows, pa.list_(pa.int64())), pa.array([values.astype(np.int64)], pa.list_(pa.int64()))]) for values in (pairs, counts)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)
                number += 1

    aligned = saved(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ALIGNED))
    pairs = aligned.where("pairs IS NOT NULL").select("part", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "held"))
    pairs = pairs.select("part", "place", F.col("held.pairs").alias("pair"), F.col("held.counts").alias("links"))
    total = pairs.groupBy("pair").agg(F.sum("links").alias("total"))
    # At most one row for each A id.
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    counted = total.withColumn("best", F.col("total") == F.max("total").over(same_b))

    def add(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        totals, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        place = np.asarray(pairs["place"])
        totals[place], best[place] = np.asarray(pairs["total"]), np.asarray(pairs["best"])
        links = [np.frombuffer(row, "<u4") for row in documents["links"].to_pylist()]
        sums = [pa.array([int(values[row].sum()) for row in links], pa.int64()) for values in (best, totals)]
        kept = [documents[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")]
        return pa.table([*kept, *sums, documents["groups_sha256"]], [field.split()[0] for field in RESULT.split(", ")])

    texts = aligned.where("links IS NOT NULL").drop("pairs", "counts")
    known = pairs.join(counted, "pair").select(F.col("part").alias("in_part"), "place", "total", "best")
    return texts.groupBy("part").cogroup(known.groupBy("in_part")).applyInArrow(add, RESULT)
