"""Toxicity scores that see through disguised spelling.

Writers hide insults as ``l0s3r``, ``l o s e r`` or ``looooser``.  A disguised
stretch of text is taken as a noisy copy of plain text: each character stands
for itself or for the letters it imitates, a repeated letter may be a single
one, and a space between single letters may not be one.  Viterbi decoding finds
the likeliest plain text under a character model of the corpus.  The restored
text is then scored by a sparse logistic regression on words and word starts.

Only disguised stretches have more than one reading; all other text is its own
likeliest reading and isn't decoded.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.llm.words import parts, split_words
from strata.session import materialize

#: Letters that a character may stand for.
IMITATES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
#: Log-probabilities of the channel: an imitation, a letter repeated for show, a space put between letters.
IMITATION, REPETITION, SPACING = math.log(0.2), math.log(0.3), math.log(0.3)

#: A word with an imitation before or between letters, a letter three times in a row, or letters kept apart by signs.
DISGUISED = re.compile(r"^[^\s]*[0-9@$!|+(€*][^\W\d_]|([^\W\d_])\1\1|^[^\W\d_](?:[.\-_][^\W\d_]){2,}$")
#: Single letters in a row that may be one word.
SPACED_LETTERS = 3

#: Characters with counts of their own in the character model; all others share the last place.
LETTERS = " abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýœ"
SIZE = len(LETTERS) + 1

PUNCTUATION = ".,;:!?\"'()[]¡¿"
FEATURE_BITS = 18
#: Labelled rows of either class that the classifier is fitted on, chosen by a hash of ``doc_id``.
SAMPLE_ROWS = 10_000
#: Toxic texts that a feature needs, and how much more usual than in clean ones it must be there.
LEAST_TEXTS, LEAST_RATIO = 3, 3


class Toxicity(NamedTuple):
    """Character log-probabilities given the two before, feature weights and bias."""

    characters: np.ndarray
    weights: np.ndarray
    bias: float


LETTER_CODES = {c: i for i, c in enumerate(LETTERS)}


def restore(stretch: str, characters: np.ndarray) -> str:
    """The likeliest plain text behind a disguised stretch, in lower case.

    A state is the last two plain characters; each input character extends
    every state by its readings, or by nothing if it only repeats or spaces.
    """
    text = stretch.lower()
    single = re.fullmatch(r"\w(?:[ .\-_]\w)+", text) is not None
    code = LETTER_CODES.get
    beam: dict[tuple[str, str], tuple[float, tuple]] = {(" ", " "): (0.0, ())}
    for place, c in enumerate(text):
        readings = [(c, 0.0)] + [(letter, IMITATION) for letter in IMITATES.get(c, "")]
        silent = None
        if place and c == text[place - 1]:
            silent = REPETITION
        elif single and not c.isalnum():
            readings, silent = [(" ", 0.0)], SPACING
        following: dict[tuple[str, str], tuple[float, tuple]] = {}
        for (before, last), (score, path) in beam.items():
            if silent is not None and following.get((before, last), (-math.inf,))[0] < score + silent:
                following[before, last] = score + silent, path
            row = characters[code(before, SIZE - 1), code(last, SIZE - 1)]
            for letter, channel in readings:
                new = score + channel + row[code(letter, SIZE - 1)]
                if following.get((last, letter), (-math.inf,))[0] < new:
                    following[last, letter] = new, (path, letter)
        beam = following
    end = LETTER_CODES[" "]
    _, path = max(
        (score + characters[code(a, SIZE - 1), code(b, SIZE - 1), end], path) for (a, b), (score, path) in beam.items()
    )
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def word_features(word: str, characters: np.ndarray) -> set[int]:
    """Hashed features of a word once restored: itself, and its first four and five letters."""
    word = word.strip(PUNCTUATION)
    if DISGUISED.search(word):
        word = restore(word, characters)
    names = []
    for part in word.split():
        names += [f"={part}"] + [f"^{part[:n]}" for n in (4, 5) if len(part) >= n]
    return {zlib.crc32(name.encode()) >> 32 - FEATURE_BITS for name in names}


def text_words(texts: pa.Array, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The distinct words of each text, as pairs of a text's position and a word's, and all words.

    Runs of single letters add the words that they spell.
    """
    words = split_words(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    names = words.distinct.to_pylist()
    owner = np.repeat(np.arange(len(texts)), np.diff(words.starts))
    pairs = np.unique(owner << 32 | words.codes)
    single = np.fromiter((len(name) == 1 and name.isalpha() for name in names), bool, len(names))[words.codes]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], single, [False]]).astype(np.int8)))
    spelled: dict[str, int] = {}
    more = []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        for first, last in zip(cuts := [start, *(np.flatnonzero(np.diff(owner[start:end])) + start + 1).tolist(), end], cuts[1:]):
            if last - first >= SPACED_LETTERS:
                for word in restore(" ".join(names[c] for c in words.codes[first:last]), characters).split():
                    more.append(int(owner[first]) << 32 | len(names) + spelled.setdefault(word, len(spelled)))
    pairs = np.concatenate([pairs, np.unique(np.array(more, np.int64))])
    return pairs >> 32, pairs & 0xFFFFFFFF, names + list(spelled)


def character_model(documents: DataFrame) -> np.ndarray:
    """Log-probabilities of characters given the two before, from the distinct words of every batch of texts.

    The table has a fixed size, so each task sends one and their sum is small.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE**3, np.int64)
        for batch in (part for whole in batches for part in parts(whole)):
            distinct = split_words(pc.utf8_lower(pc.fill_null(batch.column("text").cast(pa.large_string()), ""))).distinct
            plain = distinct.filter(pc.match_substring_regex(distinct, r"^\pL+[.,;:!?]?$"))
            joined = "  " + "  ".join(pc.utf8_rtrim(plain, ".,;:!?").to_pylist()) + "  "
            points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            codes = POINT_CODES[np.minimum(points, len(POINT_CODES) - 1)]
            total += np.bincount((codes[:-2] * SIZE + codes[1:-1]) * SIZE + codes[2:], minlength=SIZE**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["place", "n"])

    counted = documents.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    counts = np.full(SIZE**3, 0.01)
    for place, n in counted.collect():  # SIZE ** 3 rows at most
        counts[place] += n
    counts = counts.reshape(SIZE, SIZE, SIZE)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


POINT_CODES = np.full(0x180, SIZE - 1, np.int64)
for _letter, _code in LETTER_CODES.items():
    POINT_CODES[ord(_letter)] = _code


def fit_sparse(
    rows: np.ndarray, features: np.ndarray, labels: np.ndarray, sparsity: float = 1e-3, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Logistic regression with an L1 penalty and weights of zero or more; both classes weigh the same.

    Without negative weights, harmless text around an insult can't excuse it,
    however long it is.  Fitted by accelerated proximal gradient steps.
    """
    used, columns = np.unique(features, return_inverse=True)
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    weight, before, bias, bias_before, momentum = np.zeros(len(used)), np.zeros(len(used)), 0.0, 0.0, 1.0
    step = 4 / (1 + float(np.max(np.bincount(rows, minlength=len(labels)), initial=0)))
    look, look_bias = weight, bias
    for _ in range(steps):
        margin = np.bincount(rows, look[columns], len(labels)) + look_bias
        error = share * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels)
        weight = np.maximum(look - step * (np.bincount(columns, error[rows], len(used)) + sparsity), 0)
        bias = look_bias - step * error.sum()
        following = (1 + math.sqrt(1 + 4 * momentum * momentum)) / 2
        ahead = (momentum - 1) / following
        look, look_bias = weight + ahead * (weight - before), bias + ahead * (bias - bias_before)
        before, bias_before, momentum = weight, bias, following
    full = np.zeros(1 << FEATURE_BITS)
    full[used] = weight
    return full, float(bias)


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Toxicity:
    """Learn from ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The character model counts all documents.  The classifier sees at most
    ``sample_rows`` labelled documents of either class.  Rows with a null id or
    label don't count; without labelled documents every text scores one half.
    """
    spark = documents.sparkSession
    characters = character_model(documents)
    shared = spark.sparkContext.broadcast(characters)
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    present = documents.select("doc_id").distinct().join(known, "doc_id")
    chosen = present.where("toxic = 1").orderBy(order).limit(sample_rows).unionByName(
        present.where("toxic = 0").orderBy(order).limit(sample_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole)):
            owner, codes, names = text_words(batch.column("text"), shared.value)
            found = [word_features(name, shared.value) for name in names]
            rows: list[set[int]] = [set() for _ in range(len(batch))]
            for i, code in zip(owner.tolist(), codes.tolist()):
                rows[i] |= found[code]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([list(row) for row in rows], pa.list_(pa.int32()))],
                ["doc_id", "toxic", "features"],
            )

    sample = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    sample = materialize(
        sample.select("doc_id", F.col("toxic").cast("int"), "text").mapInArrow(
            features, "doc_id long, toxic int, features array<int>"
        )
    )
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Toxicity(characters, np.zeros(1 << FEATURE_BITS), 0.0)
    # Only features more usual in toxic documents can get a weight.
    single = sample.select("doc_id", "toxic", F.explode("features").alias("feature"))
    seen = single.groupBy("feature").agg(F.sum("toxic").alias("toxic_texts"), F.sum(1 - F.col("toxic")).alias("clean_texts"))
    telling = seen.where(
        (F.col("toxic_texts") >= LEAST_TEXTS)
        & (F.col("toxic_texts") / sizes[1] > LEAST_RATIO * F.col("clean_texts") / sizes[0])
    )
    pairs = single.join(telling.select("feature"), "feature").select("doc_id", "feature").toArrow()
    ids = sample.select("doc_id", "toxic").toArrow()
    names, first = np.unique(np.asarray(ids["doc_id"]), return_index=True)
    rows = np.searchsorted(names, np.asarray(pairs["doc_id"]))
    return Toxicity(characters, *fit_sparse(rows, np.asarray(pairs["feature"]), np.asarray(ids["toxic"])[first]))


def score_texts(texts: pa.Array, model: Toxicity) -> np.ndarray:
    """The probability that each text is toxic."""
    owner, codes, names = text_words(texts, model.characters)
    used = set(np.flatnonzero(model.weights).tolist())
    weights = np.zeros(len(names) + 1)
    for i, name in enumerate(names):
        if found := used.intersection(word_features(name, model.characters)):
            weights[i] = sum(model.weights[f] for f in found)
    margin = np.bincount(owner, weights[codes], len(texts)) + model.bias
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def toxicity_scores(documents: DataFrame, model: Toxicity) -> DataFrame:
    """``documents`` with a column ``toxicity`` from 0 to 1 (any other column of that name is replaced).

    A null or empty text has the score of a text without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole)):
            kept = [name for name in batch.schema.names if name != "toxicity"]
            scores = pa.array(score_texts(batch.column("text"), shared.value))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), scores], [*kept, "toxicity"])

    kept = documents.drop("toxicity")
    schema = StructType([*kept.schema.fields, StructField("toxicity", DoubleType())])
    return kept.mapInArrow(score, schema)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A document's fold, from a checksum of its id as text; null ids fall in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))
