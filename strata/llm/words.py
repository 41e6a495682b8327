"""Columnar splitting of texts into words.

A word is a run of characters other than ASCII white space.  Splitting and
numbering happen in Arrow's kernels, so Python handles each distinct word of
a batch once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """The words of a batch of texts: text i has ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    distinct: pa.Array
    starts: np.ndarray


#: Bytes of text handled at a time, which bounds the memory of columnar work on a batch.
PART_BYTES = 8_000_000


def parts(batch: pa.RecordBatch, column: str = "text", most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    numbers = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(batch)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lower-case A-Z and leave every other character alone."""
    return pc.ascii_lower(texts)


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space; null and blank texts have no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    # Trimming first keeps the split from giving empty words at the ends.
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    starts = np.asarray(lists.offsets, dtype=np.int64)
    flat = lists.flatten()
    starts = starts - starts[0]
    blank = np.asarray(pc.equal(pc.binary_length(flat), 0).fill_null(False))
    if blank.any():
        kept = np.concatenate([[0], np.cumsum(~blank)])
        starts = kept[starts]
        flat = flat.filter(pa.array(~blank))
    encoded = flat.dictionary_encode()
    return Words(np.asarray(encoded.indices), encoded.dictionary, starts)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``values[starts[i]:starts[i] + lengths[i]]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``values[starts[i]:starts[i + 1]]`` for every i, empty slices included."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]
