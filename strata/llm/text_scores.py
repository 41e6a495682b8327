"""Scores of texts under the Pitman-Yor model, beside a smoothed count of words.

The word score of a text needs the corpus count of each of its words, and the
vocabulary grows with the corpus.  So the words travel, not the vocabulary: each
part of the corpus sends, to the task that a word's hash names, which of its
texts hold the word and how often.  That task knows the word's full count and
sends back what its words add to each text.  Symbols that are too rare for every
worker to know travel in the same way, to the task that has their contexts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from strata.llm.pitman_yor import PART_BYTES, Scorer, by_bucket, fit, probabilities, unpacked
from strata.llm.words import lower_ascii, parts, split_words
from strata.session import materialize

SCORED = "doc_ids array<long>, held_out array<boolean>, tokens array<long>, scores array<double>"
SENT = f"bucket int, part long, hashes binary, holders binary, texts binary, times binary, learned binary, symbols binary, owners binary, {SCORED}"
ADDED = f"part long, vocabulary long, learned_tokens long, added binary, known binary, rare binary, {SCORED}"
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, word_sum double, score double"
OWN = ["doc_ids", "held_out", "tokens", "scores"]


def score_texts(documents: DataFrame, held_out: str) -> DataFrame:
    """Score every text, learning from the rows whose ``held_out`` column is false.

    ``documents`` needs ``doc_id``, ``text`` and the boolean column that
    ``held_out`` names.  Tokens are words in lower case (A-Z) and one end for each
    text; a null or blank text is an end alone.  Gives one row per row:

    * ``n_tokens``, and ``n_known`` of them that the learned texts have;
    * ``train_tokens``, all tokens of the learned texts;
    * ``base_score``, the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) with a
      token's count c among the N learned tokens of V kinds;
    * ``score``, the text's log10 probability under the Pitman-Yor model.
    """
    from xxhash import xxh64_intdigest

    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.col(held_out).alias("held_out"))
    model = fit(rows.where("not held_out"))
    buckets = model.buckets
    common, top = spark.sparkContext.broadcast((model.common, model.logs)), spark.sparkContext.broadcast(model.top)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, part = Scorer(*common.value), TaskContext.get().partitionId() << 32
        for batch in (piece for whole in batches for piece in parts(whole, most=PART_BYTES)):
            scores, tokens, symbols, owners = scorer.score(batch.column("text"))
            by_context, symbol_edges = by_bucket(symbols, buckets)
            symbols, owners = symbols[by_context], owners[by_context]
            words = split_words(lower_ascii(batch.column("text")))
            # The end is a token of every text; no word has its hash.
            hashes = np.array([xxh64_intdigest(word) | 1 for word in words.distinct.to_pylist()] + [0], np.uint64)
            texts = np.arange(len(batch))
            owner = np.concatenate([np.repeat(texts, np.diff(words.starts)), texts])
            codes = np.concatenate([words.codes, np.full(len(batch), len(hashes) - 1)])
            order = np.argsort(hashes % np.uint64(buckets), kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            pairs, times = np.unique(rank[codes] << 32 | owner, return_counts=True)
            word, text = pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.uint32)
            holders = np.bincount(word, minlength=len(order)).astype(np.uint32)
            edges = np.searchsorted((hashes % np.uint64(buckets))[order], np.arange(buckets + 1))
            pair_edges = np.concatenate([[0], np.cumsum(holders, dtype=np.int64)])[edges]
            learned = np.packbits(~np.asarray(batch.column("held_out"))).tobytes()
            own = {
                "doc_ids": batch.column("doc_id").to_pylist(), "held_out": batch.column("held_out").to_pylist(),
                "tokens": tokens.tolist(), "scores": scores.tolist(),
            }
            sent = [
                {
                    "bucket": bucket, "part": part, "hashes": hashes[order[a:b]].tobytes(), "holders": holders[a:b].tobytes(),
                    "texts": text[c:d].tobytes(), "times": times[c:d].astype(np.uint32).tobytes(), "learned": learned,
                    "symbols": symbols[e:f].tobytes(), "owners": owners[e:f].tobytes(),
                } | (own if bucket == part % buckets else dict.fromkeys(OWN))
                for bucket, (a, b, c, d, e, f) in enumerate(
                    zip(edges, edges[1:], pair_edges, pair_edges[1:], symbol_edges, symbol_edges[1:])
                )
                if b > a or f > e or bucket == part % buckets
            ]
            yield pa.RecordBatch.from_pylist(sent, SENT_SCHEMA)
            part += 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got, levels = [], {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["part"] is None:
                levels[row["bucket"]] = unpacked(row["levels"])
            else:
                got.append(row)
        if not got:
            return
        read = lambda name, kind: [np.frombuffer(row[name], kind) for row in got]
        hashes, holders, texts, times = (
            read("hashes", np.uint64), read("holders", np.uint32), read("texts", np.uint32), read("times", np.uint32)
        )
        words, number = np.unique(np.concatenate(hashes), return_inverse=True)
        numbers = np.split(number, np.cumsum([len(each) for each in hashes])[:-1])
        counts = np.zeros(len(words))
        for row, own, held, text, n in zip(got, numbers, holders, texts, times):
            learned = np.unpackbits(np.frombuffer(row["learned"], np.uint8))
            counts += np.bincount(np.repeat(own, held), learned[text] * n, len(words))
        logs, seen = np.log10(counts + 0.5), counts > 0
        for i, (row, own, held, text, n) in enumerate(zip(got, numbers, holders, texts, times)):
            word = np.repeat(own, held)
            symbols, place = np.unique(np.frombuffer(row["symbols"], np.uint64), return_inverse=True)
            rare = np.log10(probabilities(symbols, top.value + levels.get(row["bucket"], [])).mean(axis=0))
            owners = np.frombuffer(row["owners"], np.uint32)
            size = 8 * len(row["learned"])
            yield pa.RecordBatch.from_pylist([
                {
                    "part": row["part"],
                    "vocabulary": 0 if i else int(seen.sum()),
                    "learned_tokens": 0 if i else int(counts.sum()),
                    "added": np.bincount(text, logs[word] * n, size).tobytes(),
                    "known": np.bincount(text, seen[word] * n, size).tobytes(),
                    "rare": np.bincount(owners, rare[place], size).tobytes(),
                } | {name: row[name] for name in OWN}
            ], ADDED_SCHEMA)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sums, own = None, 0.0, None

        def result() -> pa.RecordBatch:
            added, known, rare = sums[:, : len(own["scores"])]
            columns = [own["doc_ids"], own["held_out"], own["tokens"], known.astype(np.int64), added, rare + own["scores"]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT_SCHEMA)], schema=RESULT_SCHEMA)

        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    if part is not None:
                        yield result()
                    part, sums = row["part"], 0.0
                sums = sums + np.stack([np.frombuffer(row[name], np.float64) for name in ("added", "known", "rare")])
                own = row if row["scores"] is not None else own
        if part is not None:
            yield result()

    sent = rows.mapInArrow(send, SENT).unionByName(model.lower, allowMissingColumns=True)
    added = materialize(sent.repartition(buckets, "bucket").mapInArrow(add, ADDED))
    totals = added.agg(F.sum("vocabulary").alias("v"), F.sum("learned_tokens").alias("n")).first()
    learned, kinds = totals["n"] or 0, totals["v"] or 0
    scored = (
        added.select("part", "added", "known", "rare", *OWN).repartition("part").sortWithinPartitions("part").mapInArrow(total, RESULT)
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"),
        (F.col("word_sum") - F.col("n_tokens") * F.log10(F.lit(learned + 0.5 * (kinds + 1)))).alias("base_score"),
        "score",
    )


OWN_FIELDS = [
    ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
    ("tokens", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64())),
]
SENT_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("part", pa.int64())]
    + [(name, pa.binary()) for name in ("hashes", "holders", "texts", "times", "learned", "symbols", "owners")] + OWN_FIELDS
)
ADDED_SCHEMA = pa.schema(
    [("part", pa.int64()), ("vocabulary", pa.int64()), ("learned_tokens", pa.int64()), ("added", pa.binary()), ("known", pa.binary()), ("rare", pa.binary())]
    + OWN_FIELDS
)
RESULT_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
    ("word_sum", pa.float64()), ("score", pa.float64()),
])
