"""Removal of repeated lines, also slightly changed ones.

Lines are compared by their words in lower case without the punctuation around
them.  Lines that share a block of two neighbouring words meet in a bucket;
there, lines whose SimHashes are not too far apart are linked if their edit
similarity, counted in words, is high enough.  Of each group of linked lines the
first occurrence stays, in order of ``doc_id`` and line.

An edit spoils two blocks at most.  So the first block that two similar lines share,
in an order that all lines follow, comes after two other ones for each edit at
most.  Every line enters the buckets of that many blocks and one more, so every two
similar lines meet.  Blocks of rare words come first, as few lines hold them.

Two bytes stand for a word: both tell its blocks, one is enough to compare lines.
Different words share a byte once in 256 times, which can't bring unlike lines near
the threshold, and the texts themselves stay out of every shuffle but the last.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from strata.llm.components import connected_components
from strata.llm.storage import if_small, saved
from strata.llm.words import lower_ascii, parts, split_words, sums

#: Words in common for 80 % of two lines leave their SimHashes about 13 bits apart, unlike lines 32.
MOST_BITS = 24
LEAST_SIMILARITY = 0.8
#: Shorter lines stay, however often they repeat.
LEAST_WORDS = 1
#: Lines of a bucket compared in one task; larger buckets are compared part by part.
PART_LINES = 2_000
#: Buckets up to this size lose the lines that are near no other one before the words are brought together.
SMALL_BUCKET = 64

LINES = "doc_id long, text_key long, line int, line_key long, simhash long, words binary, second binary"


class Lines(NamedTuple):
    """Lines of a batch of texts: position of the text, key, SimHash, count of words, first and second bytes of the words."""

    owner: np.ndarray
    keys: np.ndarray
    simhashes: np.ndarray
    counts: np.ndarray
    words: pa.BinaryArray
    second: pa.BinaryArray

    @property
    def blocks(self) -> pa.ListArray:
        """What the lines are found by where all words are equally rare."""
        line, blocks = first_blocks(self.words, self.second, np.zeros(1 << 16, np.int64), LEAST_SIMILARITY)
        offsets = np.searchsorted(line, np.arange(len(self.counts) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(blocks))


def needed_blocks(longest: int, least: float) -> np.ndarray:
    """For every count of words up to ``longest``, how many first blocks find all similar lines.

    A word put in spoils one block of a line, any other edit two.  Lines that
    allow no edit are only similar to their copies and need none.
    """
    words = np.arange(longest + 1)
    needed = np.zeros(longest + 1, np.int64)
    # More words put in than the next few allow for no further edit.
    for more in range(int(1 / (1 - least)) + 2 if least < 1 else 0):
        edits = ((1 - least) * (words + more) + 1e-9).astype(np.int64)
        possible = (edits > 0) & (edits >= more)
        needed = np.maximum(needed, np.where(possible, 2 * edits - more + 1, 0))
    return needed


def word_codes(words: pa.BinaryArray, second: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The two bytes of every word as one number, and where each line's words start."""
    starts = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(words), dtype=np.int64))])
    low, high = (
        np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(part)], part), b"")[0].as_py(), np.uint8)
        for part in (words, second)
    )
    return low | high.astype(np.int64) << 8, starts


def first_blocks(
    words: pa.BinaryArray, second: pa.BinaryArray, frequency: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of neighbouring words that lines are found by, rare ones first: positions of lines, and pairs.

    ``frequency`` has a number under 1,024 for each code of a word, larger for frequent words.
    """
    codes, starts = word_codes(words, second)
    counts = np.diff(starts)
    most = needed_blocks(int(counts.max(initial=0)), least)[counts]
    line = np.repeat(np.arange(len(counts)), counts)
    inside = np.flatnonzero((line[1:] == line[:-1]) & (most[line[1:]] > 0))
    a, b = codes[inside], codes[inside + 1]
    # One number sorts by line, then by frequency, then by pair.
    order = np.unique(line[inside] << 43 | frequency[a] + frequency[b] << 32 | a << 16 | b)
    line = order >> 43
    first = np.arange(len(line)) - np.searchsorted(line, np.arange(len(counts)))[line] < most[line]
    return line[first], order[first] & 0xFFFFFFFF


def line_features(texts: pa.Array) -> Lines:
    """Everything that lines are compared by."""
    from xxhash import xxh64_intdigest

    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    owner = np.repeat(np.arange(len(texts)), np.diff(np.asarray(lists.offsets)))
    words = split_words(lower_ascii(lists.flatten()))
    plain = pc.utf8_trim(pc.utf8_lower(words.distinct), string.punctuation + "…“”„«»¿¡").to_pylist()
    hashes = np.array([xxh64_intdigest(word) if word else 0 for word in plain], np.uint64)
    named = np.array([bool(word) for word in plain], bool)[words.codes] if plain else np.zeros(0, bool)
    starts = np.concatenate([[0], np.cumsum(named)])[words.starts]
    codes = words.codes[named]
    counts = np.diff(starts)

    place = np.arange(len(codes)) - np.repeat(starts[:-1], counts)
    powers = np.cumprod(np.full(int(counts.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64))
    keys = sums(hashes[codes] * powers[place], starts)

    # Counters of bits set, for each of the 64 places, several to an integer.
    counter = np.uint16 if counts.max(initial=0) < 1 << 16 else np.uint32
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(counter).view(np.uint64)
    simhashes = np.zeros(len(counts), np.uint64)
    first = 0
    while first < len(counts):
        final = max(first + 1, int(np.searchsorted(starts, starts[first] + 100_000, "right")) - 1)
        part = codes[starts[first] : starts[final]]
        full = counts[first:final] > 0
        if full.any():
            set_bits = np.add.reduceat(bits[part], (starts[first:final] - starts[first])[full], axis=0).view(counter)
            most = 2 * set_bits.astype(np.int64) > counts[first:final][full][:, None]
            simhashes[first:final][full] = np.packbits(most, axis=1, bitorder="little").view(np.uint64)[:, 0]
        first = final
    offsets = pa.py_buffer(starts.astype(np.int32))
    words, second = (
        pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer((hashes >> np.uint64(bits)).astype(np.uint8)[codes])])
        for bits in (56, 48)
    )
    return Lines(owner, keys, simhashes, counts, words, second)


def edit_distance(a: bytes, b: bytes) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b`` (bit-parallel)."""
    if not a or not b:
        return len(a) or len(b)
    masks: dict[int, int] = {}
    for i, c in enumerate(a):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, score = full, 0, len(a)
    for c in b:
        same = masks.get(c, 0)
        across = same | down
        same |= ((same & up) + up) ^ up
        plus, minus = down | full & ~(same | up), up & same
        score += bool(plus & top) - bool(minus & top)
        plus, minus = (plus << 1 | 1) & full, minus << 1 & full
        up, down = minus | full & ~(across | plus), plus & across
    return score


def similar(a: bytes, b: bytes, least: float) -> bool:
    longest = max(len(a), len(b))
    allowed = int((1 - least) * longest + 1e-9)
    if len(a) == len(b) and np.count_nonzero(np.frombuffer(a, np.uint8) != np.frombuffer(b, np.uint8)) <= allowed:
        return True
    if abs(len(a) - len(b)) > allowed:
        return False
    # What both lines begin and end with needs no edits.
    short = min(len(a), len(b))
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    start = int(np.argmax(np.append(x[:short] != y[:short], True)))
    rest = short - start
    end = int(np.argmax(np.append(x[::-1][:rest] != y[::-1][:rest], True)))
    return edit_distance(a[start : len(a) - end], b[start : len(b) - end]) <= allowed


def group_links(keys: list[int], simhashes: np.ndarray, words: list[bytes], most_bits: int, least: float) -> list[tuple]:
    """Links that hold together whatever lines of a bucket are close in both measures."""
    label, found, bags = np.arange(len(keys)), [], None
    lengths = np.array([len(line) for line in words])
    for i in range(1, len(keys)):
        near = np.flatnonzero(np.bitwise_count(simhashes[:i] ^ simhashes[i]) <= most_bits)
        joined: set[int] = set()
        counted = False
        while len(near):
            j = int(near[0])
            if similar(words[i], words[j], least):
                # One similar line is enough to join all of its group.
                found.append((keys[i], keys[j]))
                joined.add(int(label[j]))
                near = near[label[near] != label[j]]
                continue
            near = near[1:]
            if not counted and len(near):
                # Words in common, in any order, are at least as many as the edit similarity needs.
                if bags is None:
                    bags = np.array([np.bincount(np.frombuffer(line, np.uint8), minlength=256) for line in words], np.int32)
                common = np.minimum(bags[near], bags[i]).sum(axis=1)
                near = near[common >= least * np.maximum(lengths[near], lengths[i]) - 1e-9]
                counted = True
        if len(joined) == 1:
            label[i] = joined.pop()
        elif joined:
            label[np.isin(label, list(joined))] = i
    return found


def word_frequency(lines: DataFrame) -> np.ndarray:
    """Four times the logarithm of how often each code of a word occurs in ``words`` and ``second``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            counts += np.bincount(word_codes(*batch.columns)[0], minlength=1 << 16)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["code", "n"])

    frequency = np.zeros(1 << 16, np.int64)
    for code, n in lines.select("words", "second").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n")).collect():
        frequency[code] = int(4 * np.log2(n))
    return frequency


def near_another(
    buckets: np.ndarray, lengths: np.ndarray, simhashes: np.ndarray, most_bits: int, least: float
) -> np.ndarray:
    """Positions of lines that have another one near them in their bucket; all lines of large buckets.

    Lines are in order of bucket and length in words.
    """
    first = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))[: len(buckets)]
    sizes = np.diff(np.append(first, len(buckets)))
    sizes = np.repeat(sizes, sizes)
    near = sizes > SMALL_BUCKET
    rows = np.flatnonzero(~near)
    for apart in range(1, SMALL_BUCKET):
        # Lines of smaller buckets have no other one this far away.
        rows = rows[sizes[rows] > apart]
        a, b = rows[:-apart], rows[apart:]
        both = buckets[a] == buckets[b]
        both &= lengths[a] >= least * lengths[b] - 1e-9
        both &= np.bitwise_count(simhashes[a] ^ simhashes[b]) <= most_bits
        near[a[both]] = near[b[both]] = True
    return np.flatnonzero(near)


def shared_blocks(lines: DataFrame, most_bits: int, least_similarity: float) -> DataFrame:
    """``bucket`` and ``row`` of the blocks by which a line may find a similar one."""
    frequency = word_frequency(lines)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line, blocks = first_blocks(batch.column("words"), batch.column("second"), frequency, least_similarity)
            own = batch.select(["row", "simhash"]).take(pa.array(line))
            length = np.asarray(pc.binary_length(batch.column("words")), dtype=np.int64)[line]
            yield pa.RecordBatch.from_arrays([pa.array(blocks << 32 | length), *own.columns], ["entry", "row", "simhash"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def near(rows: np.ndarray) -> pa.RecordBatch:
            buckets, lengths = rows[0] >> 32, rows[0] & 0xFFFFFFFF
            found = near_another(buckets, lengths, rows[2].view(np.uint64), most_bits, least_similarity)
            return pa.RecordBatch.from_arrays([pa.array(buckets[found]), pa.array(rows[1, found])], ["bucket", "row"])

        # The last bucket of a batch may go on in the next.
        waiting = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack([waiting, np.stack([np.asarray(column) for column in batch.columns])])
            last = int(np.argmax(rows[0] >> 32 == rows[0, -1] >> 32)) if rows.size else 0
            yield near(rows[:, :last])
            waiting = rows[:, last:]
        yield near(waiting)

    # An entry is a block and, in its lower half, the length of the line.
    found = lines.select("row", "simhash", "words", "second").mapInArrow(entries, "entry long, row long, simhash long")
    sorted_entries = found.repartition(F.shiftright("entry", 32)).sortWithinPartitions("entry")
    return sorted_entries.mapInArrow(shared, "bucket long, row long")


def similar_lines(lines: DataFrame, most_bits: int, least_similarity: float) -> DataFrame:
    """Links between similar lines of ``line_key``, ``simhash``, ``words`` and ``second``; lines may repeat.

    ``row`` numbers all of them.
    """
    # Only keys are shuffled to leave out copies, not the words.
    copied = saved(lines.groupBy("line_key").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    distinct = lines.join(if_small(copied, 16), "line_key", "left").where("first IS NULL OR row = first")
    shared = saved(shared_blocks(distinct, most_bits, least_similarity))
    # Copies meet in many buckets with the same lines; one of these is enough.
    sizes = saved(
        shared.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("row")).alias("members"))
        .groupBy("size", "members")
        .agg(F.min("bucket").alias("bucket"))
        .drop("members")
    )
    members = shared.join(if_small(sizes, 16), "bucket").join(lines.select("row", "line_key", "simhash", "words"), "row")
    # A large bucket is cut into parts, and every two parts meet in a task of their own.
    count = F.ceil(F.col("size") / PART_LINES).cast("int")
    spread = (
        members.withColumn("part", F.pmod(F.xxhash64("line_key"), count).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
        .select(
            F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("task"),
            "line_key", "simhash", "words",
        )
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            tasks, keys, simhashes = (np.asarray(rows[name]) for name in ("task", "line_key", "simhash"))
            simhashes, words = simhashes.view(np.uint64), rows["words"].combine_chunks()
            lengths = np.asarray(pc.binary_length(words))
            first = np.flatnonzero(np.append(True, tasks[1:] != tasks[:-1]))
            sizes = np.diff(np.append(first, len(tasks)))
            # Most tasks hold two lines, and most of these are unlike.
            one = first[sizes == 2]
            near = np.bitwise_count(simhashes[one] ^ simhashes[one + 1]) <= most_bits
            near &= np.minimum(lengths[one], lengths[one + 1]) >= least_similarity * np.maximum(lengths[one], lengths[one + 1]) - 1e-9
            found = [
                (keys[i], keys[i + 1]) for i in one[near].tolist()
                if similar(words[i].as_py(), words[i + 1].as_py(), least_similarity)
            ]
            for start, size in zip(first[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                own = slice(start, start + size)
                found += group_links(keys[own].tolist(), simhashes[own], words[own].to_pylist(), most_bits, least_similarity)
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            # The last task of a batch may go on in the next.
            tasks = np.asarray(batch.column("task"))
            last = int(np.argmax(tasks == tasks[-1])) if len(tasks) else 0
            if waiting and len(tasks) and (last or tasks[0] != waiting[-1].column("task")[0].as_py()):
                yield links(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            elif last:
                yield links(pa.Table.from_batches([batch.slice(0, last)]))
            if len(tasks):
                waiting.append(batch.slice(last))
        if waiting:
            yield links(pa.Table.from_batches(waiting))

    return spread.repartition("task").sortWithinPartitions("task", "line_key").mapInArrow(verify, "a long, b long")


def drop_repeated_lines(
    documents: DataFrame,
    most_bits: int = MOST_BITS,
    least_similarity: float = LEAST_SIMILARITY,
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """Keep one occurrence of every group of similar lines.

    ``documents`` needs ``doc_id`` and ``text``.  Gives every row once, with its
    columns, the remaining text and ``dropped_lines``; a text whose lines all
    appeared earlier becomes empty.  Null texts stay null.  Rows that repeat a
    ``doc_id`` and its text keep the same lines.  Lines under ``least_words``
    words stay.  Null ids count as the smallest.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole)):
            owner, keys, simhashes, counts, words, second = line_features(batch.column("text"))
            line = np.arange(len(owner)) - np.searchsorted(owner, owner)
            long_enough = np.flatnonzero(counts >= least_words)
            rows = pa.array(owner[long_enough])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows),
                    batch.column("text_key").take(rows),
                    pa.array(line[long_enough].astype(np.int32)),
                    pa.array(keys[long_enough].view(np.int64)),
                    pa.array(simhashes[long_enough].view(np.int64)),
                    words.take(pa.array(long_enough)),
                    second.take(pa.array(long_enough)),
                ],
                ["doc_id", "text_key", "line", "line_key", "simhash", "words", "second"],
            )

    keyed = documents.withColumn("text_key", F.xxhash64("text"))
    found = saved(keyed.select(F.col("doc_id").cast("long"), "text_key", "text").mapInArrow(lines, LINES).withColumn("row", F.monotonically_increasing_id()))
    place = F.struct("doc_id", "text_key", "line")
    links = similar_lines(found.select("row", "line_key", "simhash", "words", "second"), most_bits, least_similarity)
    classes = connected_components(links).withColumnRenamed("node", "line_key")
    occurrences = found.select("line_key", place.alias("place")).join(if_small(classes, 24), "line_key", "left").select(
        F.coalesce("component", "line_key").alias("line_class"), "place"
    )
    first = saved(
        occurrences.groupBy("line_class").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    repeated = (
        occurrences.join(if_small(first, 64), "line_class")
        .where("place != first")
        .groupBy(F.col("place.doc_id").alias("line_doc"), F.col("place.text_key").alias("line_text"))
        .agg(F.collect_set("place.line").alias("repeated"))
    )
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("repeated", i))
    others = [name for name in documents.columns if name != "text"]
    return keyed.join(
        repeated, F.col("doc_id").eqNullSafe(F.col("line_doc")) & (F.col("text_key") == F.col("line_text")), "left"
    ).select(
        *others,
        F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size("repeated"), F.lit(0)).alias("dropped_lines"),
    )
