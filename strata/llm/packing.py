"""Cost-balanced packing of tokenised documents into training sequences.

The work of a training step on a document piece of n tokens is a linear part
(projections, feed-forward) and a quadratic part (attention inside the piece).
Sequences of equal length can therefore differ in work, and the slowest one
holds up its step.  Each block of documents is packed by giving its pieces, in
descending order of cost, to the sequence with the lowest cost so far that
still has room.

A block fills its sequences exactly: they are as many full-length sequences as
its tokens fill, plus sequences of power-of-two lengths for the remainder, so
that no position is padding.  Pieces that no sequence has room for are cut.

Blocks are runs of documents within one input partition, so packing needs no
shuffle, holds one block in memory and repeats exactly if a task is run again.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strata.llm.token_ids import encoder, share_tokenizer
from strata.llm.words import parts

SEQUENCE_TOKENS = 4096
#: Tokens of a block; a block ends with the first document that reaches it.
BLOCK_TOKENS = 2_000_000
#: Bytes of text encoded at a time, which bounds a worker's memory.
TEXT_BYTES = 4_000_000
#: Attention's share of the work per token and per token attended to, against a
#: linear part of 1; 1 / (6 * width) for a transformer layer 2,048 wide.
QUADRATIC_COST = 1 / 12_288

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, sequence_tokens long, cost double"
)


def piece_cost(tokens: int, quadratic: float = QUADRATIC_COST) -> float:
    """Estimated work on a piece: linear plus quadratic in its tokens."""
    return tokens + quadratic * tokens * tokens


def sequence_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Full sequences, then one power of two for each bit of the remainder."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def assign(lengths: list[int], longest: int = SEQUENCE_TOKENS, quadratic: float = QUADRATIC_COST) -> list[tuple]:
    """Pack documents of the given lengths; gives (document, start, length, sequence, offset).

    Pieces come in descending order of cost.  Each goes to the sequence of
    lowest cost with room for all of it.  If there is none, the sequence with
    the most room takes what fits and the rest is placed in its turn.
    """
    capacity = sequence_lengths(sum(lengths), longest)
    room, cost = np.array(capacity, np.int64), np.zeros(len(capacity))
    waiting = []
    for document, length in enumerate(lengths):
        for start in range(0, length, longest):
            waiting.append((-min(longest, length - start), document, start))
    heapq.heapify(waiting)
    placed = []
    while waiting:
        size, document, start = heapq.heappop(waiting)
        size = -size
        fits = room >= size
        if fits.any():
            chosen = int(np.argmin(np.where(fits, cost, np.inf)))
        else:
            chosen = int(np.argmax(room))
            heapq.heappush(waiting, (int(room[chosen]) - size, document, start + int(room[chosen])))
            size = int(room[chosen])
        placed.append((document, start, size, chosen, capacity[chosen] - int(room[chosen])))
        room[chosen] -= size
        cost[chosen] += piece_cost(size, quadratic)
    return placed


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int = 2,
    sequence_tokens: int = SEQUENCE_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Pack every text into sequences; gives one row per piece.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null or empty text is packed as its end id alone.  Repeated rows are packed
    each on its own, a null ``doc_id`` is kept, and an empty table gives no
    rows.  ``sequence_tokens`` must be a power of two.

    Result: ``start`` and ``length`` of the piece in its document's ids, their
    ``ids_crc32``, the document's ``doc_tokens``, the ``sequence_id`` with the
    piece's ``offset`` there, the sequence's ``sequence_tokens``, and the
    piece's ``cost``.
    """
    if sequence_tokens & (sequence_tokens - 1) or sequence_tokens < 1:
        raise ValueError("sequence_tokens must be a power of two")
    tokenizer = share_tokenizer(documents.sparkSession, tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        next_id = TaskContext.get().partitionId() << 36
        doc_ids: list = []
        held: list[np.ndarray] = []
        tokens = 0

        def flush() -> pa.RecordBatch:
            nonlocal next_id, doc_ids, held, tokens
            lengths = [len(ids) for ids in held]
            capacity = sequence_lengths(tokens, sequence_tokens)
            rows = [
                (doc_ids[d], start, size, zlib.crc32(held[d][start : start + size]), lengths[d],
                 next_id + sequence, offset, capacity[sequence], piece_cost(size))
                for d, start, size, sequence, offset in assign(lengths, sequence_tokens)
            ]
            next_id += len(capacity)
            doc_ids, held, tokens = [], [], 0
            names = [field.split()[0] for field in PIECES.split(", ")]
            kinds = [pa.int64()] * 8 + [pa.float64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in (part for whole in batches for part in parts(whole, most=TEXT_BYTES)):
            ids, starts = encode(batch.column("text"), end_id)
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                doc_ids.append(doc_id)
                held.append(ids[starts[i] : starts[i + 1]])
                tokens += len(held[-1])
                if tokens >= block_tokens:
                    yield flush()
        if held:
            yield flush()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)
