"""Token-id files compressed with a grammar of frequent pairs.

The ids of a run of documents form a shard.  Frequent pairs of neighbouring
symbols are replaced by new symbols (nonterminals), over and over, as in
Re-Pair: symbol ``BASE + r`` stands for the pair of rule r.  Each round replaces
all pairs that occur often enough at once instead of the single most frequent
one, so a shard needs a few passes rather than one for each rule.  No pair
spans two documents.

A shard is one row of a Parquet file: the rules, the expanded length of every
rule, the remaining symbols, and for each document its id, its first symbol and
its first token.  A reader finds any token from the expansion lengths and
expands only the symbols around it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.llm.token_ids import encoder, share_tokenizer
from strata.llm.words import gather, parts

#: First nonterminal; token ids are smaller.
BASE = 1 << 20
#: Tokens after which a shard ends (with the document that reaches it).
SHARD_TOKENS = 1_000_000
#: Occurrences a pair needs to get a rule.
LEAST_PAIRS = 16
#: Size (in bits) of the table that finds a pair's rule.
SLOT_BITS = 20

SHARDS = (
    "part int, shard int, first_token long, tokens long, rules binary, rule_lengths binary, symbols binary, "
    "doc_ids array<long>, doc_symbols binary, doc_tokens binary"
)


class Grammar(NamedTuple):
    """Rules (pairs of symbols), their expanded lengths, and what is left of the sequence."""

    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    doc_symbols: np.ndarray


def compress(ids: np.ndarray, doc_starts: np.ndarray, least: int = LEAST_PAIRS) -> Grammar:
    """Replace pairs by nonterminals until none is frequent.  ``doc_starts`` has the total as its last entry."""
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(ids) + 1, bool)
    last[doc_starts[1:] - 1] = True  # an empty run of documents marks the spare entry at the end
    last = last[:-1]
    rules, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.int64)
    while len(symbols) > 1:
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        open_pairs = ~last[:-1]
        # A pair is at most as frequent as its slot, so only pairs of busy slots are sorted and counted.
        busy = np.bincount(slots[open_pairs], minlength=1 << SLOT_BITS) >= least
        ordered = np.sort(pairs[open_pairs & busy[slots]])
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
        frequent = ordered[edges][np.diff(np.append(edges, len(ordered))) >= least]
        if not len(frequent):
            break
        # Where two frequent pairs share a slot, one of them waits for the next round.
        slot_rule = np.zeros(1 << SLOT_BITS, np.int64)
        slot_rule[((frequent * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] = np.arange(len(frequent))
        rule = slot_rule[slots]
        at = np.flatnonzero((frequent[rule] == pairs) & open_pairs)
        # Of overlapping pairs, every second one counts from the left.
        run = np.concatenate([[True], np.diff(at) > 1])
        within = np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]
        at = at[within % 2 == 0]
        used, number = np.unique(rule[at], return_inverse=True)
        made = np.stack([frequent[used] >> np.uint64(32), frequent[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        symbols[at] = BASE + len(rules) + number
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        lengths = np.concatenate([lengths, expanded(made, lengths).sum(axis=1)])
        rules = np.concatenate([rules, made])
    sizes = expanded(symbols, lengths)
    doc_symbols = np.searchsorted(np.concatenate([[0], np.cumsum(sizes)]), doc_starts)
    return Grammar(rules, lengths, symbols, doc_symbols)


def expanded(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many tokens each symbol stands for."""
    if not len(lengths):
        return np.ones(symbols.shape, np.int64)
    rule = symbols.astype(np.int64) - BASE
    return np.where(rule >= 0, lengths[np.maximum(rule, 0)], 1)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The token ids that symbols stand for."""
    inner = symbols >= BASE
    if not inner.any():
        return symbols.astype("<u4")
    used, number = np.unique(symbols[inner], return_inverse=True)
    flat, sizes = expand_levels(used, rules), expanded(used, lengths)
    starts = np.zeros(len(symbols), np.int64)
    starts[inner] = (np.cumsum(sizes) - sizes)[number]
    starts[~inner] = len(flat) + np.arange(len(symbols) - len(number))
    return gather(np.concatenate([flat, symbols[~inner]]), starts, expanded(symbols, lengths)).astype("<u4")


def expand_levels(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """Expand symbols top down, one level of the grammar at a time."""
    while (inner := symbols >= BASE).any():
        starts = np.cumsum(inner) + np.arange(len(symbols)) - inner
        grown = np.empty(len(symbols) + int(inner.sum()), np.uint32)
        pairs = rules[symbols[inner] - BASE]
        grown[starts[~inner]] = symbols[~inner]
        grown[starts[inner]], grown[starts[inner] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = grown
    return symbols


def read_slice(grammar: Grammar, document: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one document, expanding only the symbols that hold them."""
    symbols = grammar.symbols[grammar.doc_symbols[document] : grammar.doc_symbols[document + 1]]
    ends = np.cumsum(expanded(symbols, grammar.lengths))
    first, final = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    before = int(ends[first - 1]) if first else 0
    return expand(symbols[first : final + 1], grammar.rules, grammar.lengths)[start - before : stop - before]


def open_shard(row: dict) -> Grammar:
    """The grammar of one row of a shard file."""
    return Grammar(
        np.frombuffer(row["rules"], np.uint32).reshape(-1, 2),
        np.frombuffer(row["rule_lengths"], np.int64),
        np.frombuffer(row["symbols"], np.uint32),
        np.frombuffer(row["doc_symbols"], np.int64),
    )


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode every text and write its ids, in ascending ``doc_id`` order, to ``path``.

    ``documents`` needs ``doc_id`` and ``text``.  A null text has its end id
    only; null ids come first; rows with the same id lie side by side, in an
    order that depends on their texts alone.  An empty table gives files
    without shards.  ``path`` must not exist.
    """
    tokenizer = share_tokenizer(documents.sparkSession, tokenizer_path)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        shard = written = tokens = 0
        doc_ids: list = []
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            nonlocal shard, written, tokens, doc_ids, held
            starts = np.concatenate([[0], np.cumsum([len(ids) for ids in held])]).astype(np.int64)
            g = compress(np.concatenate(held), starts)
            row = {
                "part": part, "shard": shard, "first_token": written, "tokens": tokens,
                "rules": g.rules.tobytes(), "rule_lengths": g.lengths.tobytes(), "symbols": g.symbols.tobytes(),
                "doc_ids": doc_ids, "doc_symbols": g.doc_symbols.astype(np.int64).tobytes(), "doc_tokens": starts.tobytes(),
            }
            shard, written, tokens, doc_ids, held = shard + 1, written + tokens, 0, [], []
            return pa.RecordBatch.from_pylist([row], SHARD_SCHEMA)

        for batch in (part for whole in batches for part in parts(whole)):
            ids, starts = encode(batch.column("text"), end_id)
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                doc_ids.append(doc_id)
                held.append(ids[starts[i] : starts[i + 1]])
                tokens += len(held[-1])
                if tokens >= shard_tokens:
                    yield flush()
        if held:
            yield flush()

    text_key = F.xxhash64("text")
    (
        documents.select("doc_id", "text", text_key.alias("text_key"))
        .repartitionByRange("doc_id", "text_key")
        .sortWithinPartitions("doc_id", "text_key")
        .select("doc_id", "text")
        .mapInArrow(shards, SHARDS)
        .write.parquet(path)
    )


SHARD_SCHEMA = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("first_token", pa.int64()), ("tokens", pa.int64())]
    + [(name, pa.binary()) for name in ("rules", "rule_lengths", "symbols")]
    + [("doc_ids", pa.list_(pa.int64())), ("doc_symbols", pa.binary()), ("doc_tokens", pa.binary())]
)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document of the files at ``path``.

    Gives ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32`` over the decoded ids as little-endian
    unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                g, starts = open_shard(row), np.frombuffer(row["doc_tokens"], np.int64)
                ids = expand(g.symbols, g.rules, g.lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(sums), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts[:-1] + row["first_token"]),
                        pa.array(np.diff(starts)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "doc_id", "start_in_part", "n_tokens", "ids_crc32"],
                )

    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    # One row for each file written, however many documents there are.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    return (
        shards.mapInArrow(decode, "part int, doc_id long, start_in_part long, n_tokens long, ids_crc32 long")
        .join(F.broadcast(offsets), "part")
        .select("doc_id", (F.col("start_in_part") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
    )
