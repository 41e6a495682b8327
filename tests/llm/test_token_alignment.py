"""Token alignment against a plain walk over both token lists; the texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm.token_alignment import align_tokenizers, byte_letters, common_ends

TEXTS = [
    (1, "the cat sat on the mat, it's 12 3.45"), (2, "the cat sat on the mat, it's 12 3.45"), (3, " leading"), (4, "trailing "),
    (5, "two  blanks and\n\n  an indent \n x"), (6, "<s> and <|endoftext|> as text"), (7, "a ▁ that B reads as a blank"),
    (8, "ﬁ é 日本語 \U0001f389"), (9, None), (10, ""), (11, " "), (12, "\n"), (None, "no id"), (13, "word " * 30_000 + "end"),
    (1, "another text of the same id"),
]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plainly(texts, paths):
    """Every document's figures, by walking through its tokens one by one."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    letters, documents, links = byte_letters(), [], Counter()
    for doc_id, text in texts:
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        pieces = [(b_model.id_to_piece(i), b_model.is_byte(i)) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            documents.append((doc_id, 0, 0, [], ""))
            continue
        ends = dict(zip(np.cumsum([len(t) for t in a_bytes]).tolist(), range(len(a))))
        own, groups, i, j = [], [], 0, 0
        for place, end in enumerate(np.cumsum([len(t) for t in b_bytes]).tolist()):
            if end in ends:
                groups.append(f"{','.join(map(str, a[i : ends[end] + 1]))}|{','.join(map(str, b[j : place + 1]))}")
                own.append((a[ends[end]], b[place]))
                i, j = ends[end] + 1, place + 1
        links.update(own)
        documents.append((doc_id, len(a), len(b), own, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (_, b), count in links.items():
        best[b] = max(best[b], count)
    return [
        (i, a, b, len(own), len(own), sum(links[x] == best[x[1]] for x in own), sum(links[x] for x in own), digest)
        for i, a, b, own, digest in documents
    ]


def test_alignment_equals_a_plain_walk(spark, paths):
    rows = spark.createDataFrame([(i, t, 0, 0) for i, t in TEXTS], "doc_id long, text string, part int, pairs int")
    found = [tuple(row) for row in align_tokenizers(rows, *paths).collect()]
    assert sorted(found, key=str) == sorted(plainly(TEXTS, paths), key=str)
    assert align_tokenizers(rows.limit(0), *paths).count() == 0


def test_pieces_of_any_size_find_all_common_ends():
    r = np.random.default_rng(5)
    for _ in range(200):
        a, b = (np.unique(r.integers(0, 60, r.integers(0, 40))) for _ in range(2))
        i, j = common_ends(a, b, piece=int(r.integers(1, 9)))
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()
