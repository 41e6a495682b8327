"""Line dedup against comparing all lines with each other."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from strata.llm.line_dedup import drop_repeated_lines, first_blocks, line_features, near_another, word_codes


def word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def changed(words: list[str], edits: int, dice: random.Random) -> list[str]:
    """Made-up damage: words replaced, removed or put in at random places."""
    words = list(words)
    for number in range(edits):
        at = dice.randrange(len(words))
        words[at : at + dice.choice([1, 1, 0])] = dice.choice([[f"new{number}x{at}"], []]) if len(words) > 5 else ["other"]
    return words


def test_finds_the_lines_that_comparing_all_pairs_finds(spark):
    dice = random.Random(5)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "rta", "llow", "mentis")]
    lines = []
    for _ in range(120):
        line = dice.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=dice.randrange(5, 60))
        lines += [line, changed(line, dice.randint(1, max(1, len(line) // 5)), dice)]
    dice.shuffle(lines)
    same = {
        (i, j) for j in range(len(lines)) for i in range(j)
        if word_edits(lines[i], lines[j]) <= 0.2 * max(len(lines[i]), len(lines[j])) + 1e-9
    }
    group = list(range(len(lines)))
    for i, j in sorted(same):
        old, new = max(group[i], group[j]), min(group[i], group[j])
        group = [new if g == old else g for g in group]
    repeats = {i for i, g in enumerate(group) if g != i}
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("dropped_lines > 0")
    found = {row["doc_id"] for row in got.collect()}
    assert len(repeats) > 80
    assert found <= repeats
    assert len(found) >= 0.98 * len(repeats)


def test_every_two_similar_lines_share_a_block():
    dice = random.Random(11)
    missed = []
    for length in [*range(4, 80)] * 15:
        line = [f"word{dice.randrange(10 ** dice.randrange(1, 6))}" for _ in range(length)]
        other, apart = list(line), 5
        # Edits as far apart as the least similarity allows spoil most blocks.
        for at in reversed(range(dice.randrange(apart), length, apart)):
            other[at : at + dice.choice([0, 1, 1])] = dice.choice([[], [f"new{at}"]])
        edits = word_edits(line, other)
        if line != other and edits <= 0.2 * max(len(line), len(other)) + 1e-9:
            a, b = line_features(pa.array([" ".join(line), " ".join(other)])).blocks.to_pylist()
            missed.append(not set(a) & set(b))
    assert len(missed) > 500
    assert not any(missed)


def test_a_frequent_pair_of_long_words_does_not_bring_unlike_lines_together():
    texts = [" ".join(f"{letter}{i}" for letter in "abcdefghij") + " international organisation" for i in range(200)]
    lines = line_features(pa.array(texts))
    frequency = np.bincount(word_codes(lines.words, lines.second)[0], minlength=1 << 16)
    line, blocks = first_blocks(lines.words, lines.second, frequency, 0.8)
    assert set(line) == set(range(200))
    assert len(set(blocks)) == len(blocks)


def test_only_lines_of_fitting_length_and_simhash_stay_in_a_bucket():
    buckets = np.array([1, 2, 2, 2, 3, 3, 4, 4])
    lengths = np.array([9, 10, 12, 30, 10, 10, 5, 5])
    simhashes = np.array([0, 0, 1, 0, 0, 2**40 - 1, 7, 7], np.uint64)
    assert near_another(buckets, lengths, simhashes, 24, 0.8).tolist() == [1, 2, 6, 7]
    assert not len(near_another(buckets[:0], lengths[:0], simhashes[:0], 24, 0.8))


def test_short_lines_repeat_only_exactly_and_blank_lines_stay(spark):
    rows = [(1, "Menu\n\nRead more"), (2, "menu!\n\nRead this"), (3, "---\n\nRead more\nread more")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row["doc_id"]: row["text"] for row in got.collect()} == {1: "Menu\n\nRead more", 2: "\nRead this", 3: "---\n"}
