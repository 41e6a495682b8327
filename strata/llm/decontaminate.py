"""Benchmark passages in documents, also with small edits.

An item of n characters matches a passage that at most k edits turn into it
(inserted, deleted or replaced characters), k being a share of n.  Cut into
k + 1 pieces, an item has at least one piece without an edit.  So an automaton
finds exact occurrences of all pieces in one pass over a text, and only the
surroundings of a hit are compared, with Myers' bit-parallel edit distance.

Texts are compared in lower case with every run of other characters than
letters and digits as one space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

#: Edits allowed, as a share of an item's characters.
EDIT_SHARE = 0.05
#: Characters of benchmark text that one pass over the documents looks for.
PASS_CHARACTERS = 20_000_000

MATCHES = "doc_id long, item_id long, start long, end long, edits int"


def normalise(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def best_match(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """The fewest edits between ``pattern`` and any passage of ``text``, and where it ends.

    The columns of the edit matrix are kept as differences in the bits of two
    integers, one bit for each character of the pattern.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best = (score, 0) if score <= most else None
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = same | down
        same |= ((same & up) + up) ^ up
        plus, minus = down | full & ~(same | up), up & same
        score += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | full & ~(across | plus), plus & across
        if score <= most and (best is None or score < best[0]):
            best = score, end
    return best


def pieces_of(item: str, most: int) -> list[tuple[int, str]]:
    """``most + 1`` pieces of nearly equal length, with their places."""
    cuts = [len(item) * i // (most + 1) for i in range(most + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


class PassageFinder:
    """Finds the passages of a set of items in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float) -> None:
        import ahocorasick

        places: dict[str, list[tuple[int, int]]] = {}
        self.items = []
        for item_id, text in items:
            if text := normalise(text):
                most = int(len(text) * edit_share)
                for at, piece in pieces_of(text, most):
                    places.setdefault(piece, []).append((len(self.items), at))
                self.items.append((item_id, text, most))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        if places:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """The best match of every item found: (item id, start, end, edits) in the normalised text."""
        text = normalise(text) if text else ""
        best: dict[int, tuple[int, int, int]] = {}
        checked: set[tuple[int, int]] = set()
        for last, (length, found) in self.pieces.iter(text) if self.items and text else ():
            for item, at in found:
                _, wanted, most = self.items[item]
                # The pieces of one passage lead to the same window, or a few.
                start = max(0, last + 1 - length - at - most)
                stop = start + len(wanted) + 3 * most + 1
                if (item, start) in checked or best.get(item, (1,))[0] == 0:
                    continue
                checked.add((item, start))
                if (match := best_match(wanted, text[start:stop], most)) and match[0] < best.get(item, (most + 1,))[0]:
                    end = start + match[1]
                    best[item] = match[0], max(0, end - len(wanted)), end
        return [(self.items[i][0], start, end, edits) for i, (edits, start, end) in best.items()]


def share_items(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's items in broadcasts of bounded size.

    A benchmark is small against a corpus, but nothing bounds it: larger ones
    are looked for in several passes over the documents.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // PASS_CHARACTERS) or 1
    for number in range(passes):
        rows = benchmark.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(passes)) == number))
        yield benchmark.sparkSession.sparkContext.broadcast([tuple(row) for row in rows.select("item_id", "text").collect()])


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Every document and benchmark item of which it holds a passage.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``.  Gives ``doc_id``, ``item_id``, the approximate ``start`` and
    exact ``end`` of the item's best match in the normalised text, and its
    ``edits``.  Null and blank texts match nothing; repeated documents and
    items each match on their own; a null id stays null.
    """

    def search(batches: Iterator[pa.RecordBatch], items: Broadcast) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(items.value, edit_share)
        for batch in batches:
            found = [
                (doc_id, *match)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for match in finder.find(text)
            ]
            if found:
                kinds = [pa.int64()] * 4 + [pa.int32()]
                names = ["doc_id", "item_id", "start", "end", "edits"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    passes = [rows.mapInArrow(partial(search, items=items), MATCHES) for items in share_items(benchmark)]
    return reduce(DataFrame.unionByName, passes)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Texts are treated as in :func:`benchmark_matches`; null texts stay.
    """

    def clean(batches: Iterator[pa.RecordBatch], items: Broadcast) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(items.value, edit_share)
        for batch in batches:
            yield batch.filter(pa.array([not finder.find(text) for text in batch.column("text").to_pylist()], pa.bool_()))

    for items in share_items(benchmark):
        documents = documents.mapInArrow(partial(clean, items=items), documents.schema)
    return documents
