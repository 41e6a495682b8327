"""Near copies of documents by SimHash fingerprints and BK-trees.

A fingerprint has bit b set if more than half of a text's word shingles have
bit b set in their hash.  Texts whose fingerprints differ in a few bits are
linked; linked texts form groups, also through others.

Equal fingerprints are one node, whatever the number of documents, and the
search for near ones lies in :mod:`strata.llm.hamming`.  Its trees are small
ones for each bucket of similar fingerprints, moved by a shuffle: copying all
trees to all executors would have no bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.components import connected_components
from strata.llm.hamming import near_links
from strata.llm.storage import set_aside
from strata.session import materialize

SHINGLE_WORDS = 4
MOST_BITS = 4
#: Seed of the shingles' XXH64 hashes.
HASH_SEED = 42


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 for one without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    wide = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - wide].tolist(), ends[wide:].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start : start + 65_536].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``simhash`` (long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text.as_buffer().to_pybytes() if text.is_valid else None, shingle_words)
                      for text in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "simhash"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, simhash long")


def near_copy_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``most_bits`` bits, directly or through others.

    ``documents`` needs ``doc_id`` and ``text``.  Gives one row per input row:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` of its group.  Texts shorter than a shingle are one
    shingle; null and blank texts have fingerprint zero and are linked like any
    other.  A null ``doc_id`` names no group; a group of such rows alone has a
    null ``component_id``.
    """
    hashed = materialize(fingerprints(documents, shingle_words))
    values = hashed.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(values.select("simhash"), most_bits)).withColumnRenamed("node", "simhash")
    grouped = values.join(groups, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(first, "component").select("simhash", "component_id")
    return hashed.join(named, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every group, with all its columns.

    Of rows that repeat a ``doc_id`` and its text one stays.  Different texts that
    share a ``doc_id`` stay or go together, and stay if any of them is kept.  Rows
    without a ``doc_id`` stay.
    """
    groups = near_copy_groups(documents, shingle_words, most_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    plain, old_names = set_aside(documents)
    named = plain.join(kept, "doc_id", "left_semi").withColumn("text_key", F.xxhash64("text"))
    return named.dropDuplicates(["doc_id", "text_key"]).drop("text_key").unionByName(plain.where("doc_id is null")).select(old_names)
