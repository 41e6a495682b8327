"""A hierarchical Pitman-Yor language model over the bytes of words.

A text is its words in order, each spelled out and closed by a space, then one
end sign.  Every context of up to ``CONTEXT`` symbols is a Chinese restaurant:
the symbols that follow it are customers, tables serve symbols, and each new
table sends a customer to the restaurant of the context one symbol shorter, its
parent.  Seatings are sampled by Gibbs sweeps in several chains, and a symbol's
probability is its average over the chains.

Every context has a restaurant, however rare it is, so the model grows with the
corpus and stays distributed.  Restaurants of ``SPLIT`` symbols and more are dealt
out to buckets by the last ``SPLIT`` of them, which keeps each with its parents;
only the few shorter ones are known everywhere.  The buckets are seated first,
under short contexts that got one customer for each longer one, and the short
contexts then with the tables that the buckets have sampled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from strata.llm.words import lower_ascii, parts, split_words, sums
from strata.session import materialize

CONTEXT, SPLIT = 6, 3
DISCOUNT, STRENGTH = 0.75, 1.0
CHAINS, SWEEPS = 2, 4
SPACE, END = 0x20, 0x0A
#: Bytes of text spelled at a time, parts whose counts are merged at once, and entries that a task holds back.
PART_BYTES, MERGED_PARTS, MOST_ENTRIES = 2_000_000, 3, 1_500_000
#: Bits of a worker's table of symbols already scored, and most symbols in context whose probability every worker knows.
MEMO_BITS, MOST_COMMON = 21, 1 << 21


class Level(NamedTuple):
    """The restaurants of one context length.

    ``contexts`` and ``entries`` (context and symbol) are in order; for each
    chain, ``share`` is what an entry's own customers give, and ``rest`` the part
    of the probability that a context leaves to its parent.
    """

    contexts: np.ndarray
    entries: np.ndarray
    share: np.ndarray
    rest: np.ndarray


class Model(NamedTuple):
    """Restaurants of short contexts in ``top``, and a row for each bucket of the others in ``lower``.

    ``common`` has the most frequent symbols in context, in order, and ``logs`` their log10 probabilities.
    """

    top: list[Level]
    lower: DataFrame
    buckets: int
    common: np.ndarray
    logs: np.ndarray


def last(keys: np.ndarray, symbols: int) -> np.ndarray:
    """The last ``symbols`` symbols of each key."""
    return keys & np.uint64((1 << 8 * symbols) - 1)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket that has the longer contexts of each key's symbol."""
    mixed = last(keys >> np.uint64(8), SPLIT) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys by bucket, and where each bucket starts in it."""
    bucket = bucket_of(keys, buckets).astype(np.min_scalar_type(buckets))  # Short numbers sort much faster.
    return np.argsort(bucket, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])


def spell(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every symbol with its context in one integer, where each text starts, and its count of tokens.

    The symbol is the lowest byte, the one before it the next, and so on.
    Before a text stand end signs.
    """
    words = split_words(lower_ascii(texts))
    spelled = pc.binary_join_element_wise(words.distinct.cast(pa.large_binary()), *(pa.scalar(x, pa.large_binary()) for x in (b"", b" ")))
    lengths = np.asarray(pc.binary_length(spelled), dtype=np.int64)
    flat = np.frombuffer(spelled.buffers()[2] or b"", np.uint8)
    first = np.asarray(np.frombuffer(spelled.buffers()[1], np.int64)[spelled.offset : spelled.offset + len(spelled)])
    # End signs enter as one more word: the lead of a text, whose last sign closes the text before.
    lead = len(flat)
    flat = np.concatenate([flat, np.full(CONTEXT, END, np.uint8)])
    codes = np.insert(words.codes.astype(np.int64), words.starts[:-1], len(lengths))
    codes = np.append(codes, len(lengths))
    lengths, first = np.append(lengths, CONTEXT), np.append(first, lead)
    sizes = lengths[codes]
    ends = np.cumsum(sizes)
    symbols = flat[np.repeat(first[codes] - ends + sizes, sizes) + np.arange(int(ends[-1]))].astype(np.uint64)
    keys = symbols.copy()
    for back in range(1, CONTEXT + 1):
        keys[back:] |= symbols[:-back] << np.uint64(8 * back)
    starts = (ends - sizes)[codes == len(lengths) - 1]  # of every lead
    # A text's symbols run from the end of its lead to the first sign of the next.
    scored = np.ones(len(keys), bool)
    for sign in range(CONTEXT):
        scored[starts + sign] = sign == 0
    scored[0] = False
    counts = np.concatenate([[0], np.cumsum(scored)])
    return keys[scored], np.append(counts[starts[:-1] + CONTEXT], len(keys[scored])), np.diff(words.starts) + 1


def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct entries in order, with the sums of their numbers."""
    entries, number = np.unique(np.concatenate([entries for entries, _ in found]), return_inverse=True)
    return entries, np.bincount(number, np.concatenate([n for _, n in found]), len(entries)).astype(np.int64)


def count_symbols(documents: DataFrame, buckets: int) -> DataFrame:
    """A row for each bucket: how often every symbol occurs in its full context.

    ``above`` and ``tables`` say how many contexts of ``SPLIT`` symbols know a symbol, for
    each context one shorter; ``sizes`` counts the entries by the bits of their numbers.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def rows() -> pa.RecordBatch:
            entries, n = merged(found)
            order, edges = by_bucket(entries, buckets)
            entries, n = entries[order], n[order]
            full = np.flatnonzero(np.diff(edges))
            cut = lambda values: pa.array([values[edges[i] : edges[i + 1]].tobytes() for i in full], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), cut(entries), cut(n)], ["bucket", "entries", "n"])

        for batch in (part for whole in batches for part in parts(whole, most=PART_BYTES)):
            found.append(np.unique(spell(batch.column("text"))[0], return_counts=True))
            if len(found) == MERGED_PARTS:
                found = [merged(found)]
                if len(found[0][0]) > MOST_ENTRIES:
                    yield rows()
                    found = []
        if found:
            yield rows()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                found.setdefault(row["bucket"], []).append((np.frombuffer(row["entries"], np.uint64), np.frombuffer(row["n"], np.int64)))
        for bucket in list(found):
            entries, n = merged(found.pop(bucket))
            above, tables = np.unique(last(np.unique(last(entries, SPLIT + 1)), SPLIT), return_counts=True)
            sizes = np.bincount(np.log2(n).astype(np.int64), minlength=64)
            values = [bucket, entries.tobytes(), n.tobytes(), sizes, above.astype(np.int64), *[tables.astype(np.float64)] * CHAINS]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, COUNTED)], schema=COUNTED)

    counted = documents.select("text").mapInArrow(count, "bucket int, entries binary, n binary")
    return materialize(
        counted.repartition(buckets, "bucket").mapInArrow(gather, f"bucket int, entries binary, n binary, sizes array<long>, {SENT_UP}")
    )


TABLES = [f"tables{chain}" for chain in range(CHAINS)]
SENT_UP = "above array<long>, " + ", ".join(f"{name} array<double>" for name in TABLES)
UP_FIELDS = [("above", pa.list_(pa.int64())), *((name, pa.list_(pa.float64())) for name in TABLES)]
COUNTED = pa.schema([("bucket", pa.int32()), ("entries", pa.binary()), ("n", pa.binary()), ("sizes", pa.list_(pa.int64())), *UP_FIELDS])
SEATED = pa.schema([("bucket", pa.int32()), ("common", pa.binary()), ("levels", pa.list_(pa.binary())), *UP_FIELDS])


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Sample how many tables serve a dish, for every dish at once.

    ``pull`` is the weight of a new table for it.  The first 32 customers sit
    down one by one; later ones in parties of a tenth of those seated, who
    don't see one another.
    """
    tables = (customers > 0).astype(np.float64)
    seated = 1
    active = np.flatnonzero(customers > seated)
    while len(active):
        most = max(1, seated // 10) if seated >= 32 else 1
        waiting = customers[active] - seated
        new = pull[active] / (pull[active] + seated - discount * tables[active])
        if most == 1:
            tables[active] += random.random(len(active)) < new
        else:
            tables[active] += random.binomial(np.minimum(most, waiting).astype(np.int64), np.clip(new, 0, 1))
        seated += most
        active = active[waiting > most]
    return tables


def sample_chains(
    levels: list[tuple[np.ndarray, np.ndarray]], seed: int, sweeps: int = SWEEPS, shortest: int = 0, parents: Callable | None = None
) -> tuple[list[list[tuple]], list[np.ndarray]]:
    """Sample the contexts of ``shortest`` symbols and more, in every chain.

    ``levels`` has entries and their customers, by chain.  ``parents`` gives the
    probabilities of entries one context shorter.  Returns (contexts, entries, share,
    rest) for every context length, and the tables of the shortest, both by chain.
    """
    entries: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(levels)
    for length in range(len(levels) - 1, -1, -1):
        # A restaurant's tables need their parent's restaurant.
        below = last(entries[length + 1], shortest + length + 1) if length + 1 < len(levels) else entries[length]
        entries[length] = np.union1d(levels[length][0], below)
    places, parent, groups = [], [], []
    for length, (known, _) in enumerate(levels):
        places.append(np.searchsorted(entries[length], known))
        groups.append(np.unique(entries[length] >> np.uint64(8), return_inverse=True))
        parent.append(np.searchsorted(entries[length - 1], last(entries[length], shortest + length)) if length else None)
    bases = parents(last(entries[0], shortest)) if parents else np.full((CHAINS, len(entries[0])), 1 / 256)
    chains, sent = [], []
    for chain, base in enumerate(bases):
        random = np.random.default_rng([chain, seed])
        direct = [np.zeros(len(each)) for each in entries]
        for length, (_, n) in enumerate(levels):
            direct[length][places[length]] = n[chain]
        tables = [np.minimum(customers, 1.0) for customers in direct]
        share = [np.zeros(0)] * len(levels)
        rest = [np.zeros(0)] * len(levels)
        for sweep in range(sweeps + 1):
            customers = [each.copy() for each in direct]
            for length in range(len(levels) - 1, -1, -1):
                contexts, group = groups[length]
                if sweep:
                    busy = np.bincount(group, tables[length], len(contexts))
                    pull = (STRENGTH + DISCOUNT * busy)[group] * before[length]
                    tables[length] = seat(customers[length], pull, DISCOUNT, random)
                else:
                    tables[length] = np.minimum(customers[length], 1.0)
                if length:
                    customers[length - 1] += np.bincount(parent[length], tables[length], len(customers[length - 1]))
            before, probability = [], base
            for length, (contexts, group) in enumerate(groups):
                everyone = STRENGTH + np.bincount(group, customers[length], len(contexts))
                rest[length] = (STRENGTH + DISCOUNT * np.bincount(group, tables[length], len(contexts))) / everyone
                share[length] = (customers[length] - DISCOUNT * tables[length]) / everyone[group]
                before.append(probability[parent[length]] if length else base)
                if length + 1 < len(levels):
                    probability = share[length] + rest[length][group] * before[length]
        chains.append([(groups[i][0], entries[i], share[i], rest[i]) for i in range(len(levels))])
        sent.append(tables[0])
    return chains, sent


def packed(chains: list[list[tuple]]) -> list[bytes]:
    """The restaurants of all chains, which have the same contexts and entries, as bytes."""
    return [
        each.tobytes()
        for levels in zip(*chains)
        for each in (*levels[0][:2], *(np.stack([level[i] for level in levels]).astype(np.float32) for i in (2, 3)))
    ]


def unpacked(values: list[bytes]) -> list[Level]:
    """The levels that :func:`packed` has written."""
    read = [np.frombuffer(value, np.float32 if i % 4 > 1 else np.uint64) for i, value in enumerate(values)]
    return [Level(*(each.reshape(CHAINS, -1) if k > 1 else each for k, each in enumerate(read[i : i + 4]))) for i in range(0, len(read), 4)]


def seat_top(sent: DataFrame) -> list[Level]:
    """Seat the contexts shorter than ``SPLIT`` with the tables that longer ones send up; there are 256^2 of the longest at most."""
    table = sent.select(F.inline(F.arrays_zip("above", *TABLES))).groupBy("above").agg(*(F.sum(n).alias(n) for n in TABLES)).toArrow()
    entries = np.asarray(table["above"]).astype(np.uint64)
    order, nobody = np.argsort(entries), (np.zeros(0, np.uint64), np.zeros((CHAINS, 0)))
    customers = np.stack([np.asarray(table[name])[order] for name in TABLES])
    return unpacked(packed(sample_chains([nobody] * (SPLIT - 1) + [(entries[order], customers)], 0)[0]))


def fit(documents: DataFrame) -> Model:
    """Learn from the texts of ``documents``; each bucket of contexts is sampled in a task."""
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = count_symbols(documents, buckets)
    first = spark.sparkContext.broadcast(seat_top(counted))
    sizes = np.sum([np.zeros(64, np.int64), *counted.select("sizes").toArrow()["sizes"].to_pylist()], axis=0)
    least = 1 << int(np.count_nonzero(np.cumsum(sizes[::-1]) > MOST_COMMON))

    def seat_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            entries, n = np.frombuffer(row["entries"], np.uint64), np.frombuffer(row["n"], np.int64)
            nobody = (entries[:0], np.zeros((CHAINS, 0)))
            chains, tables = sample_chains(
                [nobody] * (CONTEXT - SPLIT) + [(entries, [n] * CHAINS)],
                row["bucket"] + 1,
                shortest=SPLIT,
                parents=lambda keys: probabilities(keys, first.value),
            )
            above, number = np.unique(last(chains[0][0][1], SPLIT), return_inverse=True)
            sent = [np.bincount(number, each, len(above)) for each in tables]
            values = [row["bucket"], entries[n >= least].tobytes(), packed(chains), above.astype(np.int64), *sent]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, SEATED)], schema=SEATED)

    lower = materialize(counted.mapInArrow(seat_bucket, f"bucket int, common binary, levels array<binary>, {SENT_UP}"))
    top = seat_top(lower)
    shared = spark.sparkContext.broadcast(top)

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys = np.frombuffer(row["common"], np.uint64)
            logs = np.log10(probabilities(keys, shared.value + unpacked(row["levels"])).mean(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(logs)], ["entry", "log"])

    table = lower.mapInArrow(common, "entry long, log double").toArrow()
    entries = np.asarray(table["entry"]).astype(np.uint64)
    order = np.argsort(entries)
    return Model(top, lower.select("bucket", "levels"), buckets, entries[order], np.asarray(table["log"])[order])


def probabilities(keys: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Each symbol's probability in its context, for every chain."""
    probability = np.full((CHAINS, len(keys)), 1 / 256)
    for length, level in enumerate(levels):
        entry = last(keys, length + 1)
        for known, wanted, values in ((level.contexts, entry >> np.uint64(8), level.rest), (level.entries, entry, level.share)):
            if len(known):
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                there = known[at] == wanted
                if known is level.contexts:
                    probability[:, there] *= values[:, at[there]]
                else:
                    probability[:, there] += values[:, at[there]]
    return probability


def log_probability(keys: np.ndarray, model: Model) -> np.ndarray:
    """log10 of each symbol's probability in its context, averaged over the chains; for a few symbols."""
    top, bucket = model.top, bucket_of(keys, model.buckets)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            places = np.flatnonzero(bucket == row["bucket"])
            found = probabilities(keys[places], top + unpacked(row["levels"])).mean(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found)], ["place", "probability"])

    probability = probabilities(keys, top).mean(axis=0)
    found = model.lower.mapInArrow(look, "place long, probability double").toArrow()
    probability[np.asarray(found["place"])] = np.asarray(found["probability"])
    return np.log10(probability)


class Scorer:
    """Scores common symbols in context, remembering those that it has met."""

    def __init__(self, common: np.ndarray, logs: np.ndarray) -> None:
        self.common, self.logs = common, logs
        self.keys = np.full(1 << MEMO_BITS, np.iinfo(np.uint64).max)
        self.values = np.zeros(1 << MEMO_BITS)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """log10 probabilities of common symbols, and NaN for others."""
        if not len(self.common):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(self.common, keys), len(self.common) - 1)
        return np.where(self.common[at] == keys, self.logs[at], np.nan)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What common symbols add to each text's log10 probability, its count of tokens, and all other symbols with their texts."""
        keys, starts, tokens = spell(texts)
        slots = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - MEMO_BITS)).astype(np.int64)
        values = self.values[slots]
        missed = np.flatnonzero(self.keys[slots] != keys)
        new, number = np.unique(keys[missed], return_inverse=True)
        found = self.look_up(new)
        values[missed] = found[number]
        places = np.zeros(len(new), np.int64)
        places[number] = slots[missed]
        self.keys[places], self.values[places] = new, found
        # Of several symbols for one slot the last stays, for keys and values alike.
        rare = np.flatnonzero(np.isnan(values))
        values[rare] = 0
        owners = np.searchsorted(starts, rare, side="right") - 1
        return sums(values, starts), tokens, keys[rare], owners.astype(np.uint32)
