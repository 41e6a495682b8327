"""Corpus operators against brute force, round trips and held-out texts, on small made-up rows with odd ones."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import pitman_yor, toxicity
from strata.llm.decontaminate import benchmark_matches, drop_contaminated
from strata.llm.grammar_files import compress, expand, read_slice, read_token_index, write_token_files
from strata.llm.licences import find_licences
from strata.llm.line_dedup import drop_repeated_lines
from strata.llm.near_copies import drop_near_copies, near_copy_groups, simhash
from strata.llm.packing import pack_documents
from strata.llm.text_scores import score_texts
from strata.llm.token_ids import default_tokenizer_path
from strata.llm.tool_links import link_tool_calls
from strata.llm.vectors import nearest_vectors

SYLLABLES = "ka lo mi ren tas vo du shi pel nor".split()
#: Columns whose names the operators also use inside.
ODD_COLUMNS = "doc_id long, text string, simhash string, line int, component_id string"


def prose(seed: int, words: int = 40) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 3))) for _ in range(words))


def texts() -> list[tuple[int | None, str | None]]:
    rows = [(i, prose(i)) for i in range(30)]
    rows += [(40, None), (41, ""), (42, " \n\t"), (None, prose(99)), (43, "é" * 70_000 + " end"), (44, prose(3)), (3, prose(3))]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts()], ODD_COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], ODD_COLUMNS)


def token_ids(text: str | None, end: int) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer_path()).encode(text or "", add_special_tokens=False).ids + [end]


def packed(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_token_once(documents, nothing):
    rows = pack_documents(documents, default_tokenizer_path(), sequence_tokens=64, block_tokens=3000).collect()
    whole = {(i, len(ids := token_ids(t, 2))): ids for i, t in texts()}
    for row in rows:
        ids = whole[row["doc_id"], row["doc_tokens"]]
        assert packed(ids[row["start"] : row["start"] + row["length"]]) == row["ids_crc32"]
    assert sum(r["length"] for r in rows) == sum(len(token_ids(t, 2)) for _, t in texts())
    for sequence in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"], r["sequence_tokens"]) for r in rows if r["sequence_id"] == sequence)
        assert [o for o, _, _ in own] == [sum(n for _, n, _ in own[:i]) for i in range(len(own))]
        assert sum(n for _, n, _ in own) == own[0][2]
    assert pack_documents(nothing, default_tokenizer_path()).count() == 0


def test_grammar_round_trip_and_slices():
    r = np.random.default_rng(1)
    ids = np.concatenate([r.integers(0, 6, 5000), np.zeros(300, int)]).astype(np.uint32)
    starts = np.array([0, 1, 1, 2000, 5300])
    grammar = compress(ids, starts, least=4)
    assert len(grammar.symbols) < len(ids) / 2
    assert (expand(grammar.symbols, grammar.rules, grammar.lengths) == ids).all()
    assert (read_slice(grammar, 3, 17, 2950) == ids[2017:4950]).all()


def test_token_files_give_places_and_checksums(spark, documents, nothing, tmp_path):
    write_token_files(documents, f"{tmp_path}/some", default_tokenizer_path(), shard_tokens=500)
    rows = read_token_index(spark, f"{tmp_path}/some").orderBy("start").collect()
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i) and len(ids) == len(texts())
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]
    assert sorted((r["doc_id"] or -1, r["ids_crc32"]) for r in rows) == sorted((i or -1, packed(token_ids(t, 1))) for i, t in texts())
    write_token_files(nothing, f"{tmp_path}/none", default_tokenizer_path())
    assert read_token_index(spark, f"{tmp_path}/none").count() == 0


def test_near_copies_match_brute_force(documents, nothing):
    rows = near_copy_groups(documents).collect()
    values = [(i, simhash(t.encode() if t else None) & (1 << 64) - 1) for i, t in texts()]
    assert sorted((r["doc_id"] or -1, r["fingerprint"]) for r in rows) == sorted((i or -1, f"{v:016x}") for i, v in values)
    group = {v: {v} for _, v in values}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for v in group[b]:
                    group[v] = group[a]
    first = {v: min((i for i, w in values if i is not None and w in group[v]), default=None) for _, v in values}
    assert all(r["component_id"] == first[int(r["fingerprint"], 16)] for r in rows)
    kept = drop_near_copies(documents)
    assert kept.columns == documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert 44 not in ids and ids.count(3) == 1 and 40 in ids and 41 not in ids and None in ids
    assert near_copy_groups(nothing).count() == 0 and drop_near_copies(nothing).count() == 0


def test_lines_stay_in_their_first_place(spark, nothing):
    line = prose(5, 60)
    changed = line.rsplit(" ", 1)[0] + " other"
    rows = [(1, f"{line}\n{prose(6)}"), (2, f"{prose(7)}\n{line.upper()}.\nShort one"), (3, changed), (4, None), (5, ""), (6, "Short one"), (2, "x y z w")]
    got = drop_repeated_lines(spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], ODD_COLUMNS), least_words=3)
    found = {(r["doc_id"], r["dropped_lines"]): r["text"] for r in got.collect()}
    assert found == {
        (1, 0): rows[0][1], (2, 1): f"{prose(7)}\nShort one", (3, 1): "", (4, 0): None, (5, 0): "", (6, 0): "Short one", (2, 0): "x y z w"
    }
    assert drop_repeated_lines(nothing).count() == 0


def test_benchmark_passages_with_edits(spark, documents, nothing):
    item = prose(500, 30)
    words = item.split()
    near = " ".join([*words[:9], words[9] + "s", *words[10:]])
    held = [(70, f"{prose(1)} {item.upper()}! {prose(2)}"), (71, f"{near} {prose(8)}"), (72, " ".join(words[:15]))]
    rows = documents.unionByName(spark.createDataFrame(held, "doc_id long, text string"), allowMissingColumns=True)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(501, 30))], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["edits"]) for r in benchmark_matches(rows, benchmark).collect()}
    assert got == {(70, 1, 0), (71, 1, 1)}
    clean = drop_contaminated(rows, benchmark)
    assert clean.count() == rows.count() - 2 and clean.columns == rows.columns
    assert benchmark_matches(nothing, benchmark).count() == 0 and drop_contaminated(rows, benchmark.limit(0)).count() == rows.count()


def test_toxicity_of_held_out_and_disguised_texts(spark, nothing):
    # Made-up insults in made-up prose.
    rows = [(i, f"{prose(i)} {'grobnik' if i % 3 == 0 else 'plain'} {prose(i + 900, 8)}") for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows] + [(None, 1), (7777, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    asked = [(0, "you grobnik"), (1, "you gr0bn1k"), (2, "you g r o b n i k"), (3, "grooobnik"), (4, prose(4000, 5000)), (5, None), (6, "")]
    got = toxicity.toxicity_scores(spark.createDataFrame([(i, t, 9.0) for i, t in asked], "doc_id long, text string, toxicity double"), model)
    assert [r["toxicity"] >= 0.5 for r in got.orderBy("doc_id").collect()] == [True] * 4 + [False] * 3
    assert toxicity.toxicity_scores(nothing, model).count() == 0
    assert toxicity.fit_toxicity(nothing, labels).bias == 0.0


def test_scores_count_words_exactly(spark, documents, nothing):
    marked = documents.withColumn("out", F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False)))
    rows = score_texts(marked, "out").collect()
    counts: dict[bytes, int] = {}
    for i, t in texts():
        if i is None or i % 5 != 1:
            for w in (t or "").encode().lower().split() + [b"\n"]:
                counts[w] = counts.get(w, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    want = []
    for i, t in texts():
        own = (t or "").encode().lower().split() + [b"\n"]
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        want.append((-1 if i is None else i, len(own), sum(w in counts for w in own), total, round(base, 6)))
    got = [(-1 if r["doc_id"] is None else r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in rows]
    assert sorted(got) == sorted(want)
    assert score_texts(nothing.withColumn("out", F.lit(False)), "out").count() == 0


def test_held_out_texts_are_likelier_than_their_words_reversed(spark):
    r = random.Random(8)
    made = [" ".join("".join(r.choices(SYLLABLES, k=r.randint(3, 5))) for _ in range(40)) for _ in range(100)]
    rows = [(i, t, i % 5 == 1) for i, t in enumerate(made)]
    rows += [(1000 + i, " ".join(w[::-1] for w in t.split()), True) for i, t, held in rows if held]
    scores = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, out boolean"), "out").collect()}
    assert all(scores[i] > scores[1000 + i] for i, _, held in rows if held and i < 1000)


def test_symbols_of_a_context_share_one_probability(documents):
    model = pitman_yor.fit(documents)
    context = np.uint64(int.from_bytes(b" kalo "[:6], "big")) << np.uint64(8)
    assert np.isclose((10 ** pitman_yor.log_probability(context | np.arange(256, dtype=np.uint64), model)).sum(), 1)


def test_a_context_seen_once_in_a_large_corpus_is_known(spark):
    # Made-up words: one text among many others, and the same text again, not learned.
    once = "zqxjkvwpyf gbhzqkxjvw"
    rows = [(i, f"{'kalo miru ' * 1000}", False) for i in range(120)] + [(1000, once, False), (1001, once, True)]
    scores = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, out boolean"), "out").collect()}
    assert np.isclose(scores[1001], scores[1000]) and scores[1001] > -0.8 * len(once)


def test_nearest_vectors_match_brute_force(spark):
    r = np.random.default_rng(3)
    plain = r.normal(size=(400, 24)).astype(np.float32)
    plain[50:90] = plain[0]
    rows = [(i, v.tolist()) for i, v in enumerate(plain)]
    odd = [(900, None), (950, [0.0] * 24), (1000, [float("nan")] * 24), (None, plain[1].tolist()), (7, plain[7].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for row in nearest_vectors(table, F.col("vec_id") % 50 == 0, probed_share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    unit = plain.astype(float) / np.linalg.norm(plain.astype(float), axis=1, keepdims=True)
    assert sorted(got) == list(range(0, 400, 50))
    found = 0
    for query, near in got.items():
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(400), -scores))[:5].tolist()
        found += len(set(best) & {i for i, _ in near})
        assert all(np.isclose(score, scores[i]) for i, score in near)
    assert found >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[50]] == [0, 51, 52, 53, 54]
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_licence_families_and_unknown_notices(spark, documents, nothing):
    notices = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "All rights reserved.", "A driving licence is needed."]
    rows = documents.unionByName(
        spark.createDataFrame([(80 + i, f"{prose(i)}\n{n}") for i, n in enumerate(notices)], "doc_id long, text string"), allowMissingColumns=True
    )
    got = {(r["doc_id"], r["paragraph"]): r["licence"] for r in find_licences(rows).collect()}
    assert got == {(80, 1): "mit", (81, 1): "apache-2.0", (82, 1): "unknown", (83, 1): "unknown"}


def test_licence_notices_without_keywords_and_over_several_lines(spark, documents):
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation"
    notices = ["Distributed under GPLv3", "Released under MIT", f"\n{gpl}\n\n{prose(7)}", "Distribuito con licenza MIT."]
    rows = documents.unionByName(
        spark.createDataFrame([(80 + i, f"{prose(i)}\n{n}") for i, n in enumerate(notices)], "doc_id long, text string"), allowMissingColumns=True
    )
    got = {(r["doc_id"], r["paragraph"]): r["licence"] for r in find_licences(rows).collect()}
    assert got == {(80, 1): "gpl", (81, 1): "mit", (82, 2): "gpl", (83, 1): "mit"}


def test_licence_classifier_learns_from_every_document(spark):
    # One text among thousands has half of all lines, and they sound like a notice.
    usual = "this project is under the terms of public water"
    rows = spark.range(3000).select("id", F.lit("ka lo mi").alias("text"))
    long = spark.createDataFrame([(3000, "\n".join([usual] * 3000)), (3001, f"A driving licence: {usual}")], "id long, text string")
    found = find_licences(rows.union(long).toDF("doc_id", "text")).collect()
    assert [(r["doc_id"], r["licence"]) for r in found] == [(3001, "unknown")]
    assert found[0]["probability"] < 0.5


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    # Calls made up for the test, some of them wrong on purpose.
    calls = spark.createDataFrame(
        [
            (1, 1, "a", "find", '{"q": {"$result": "b"}, "n": 2}'), (1, 2, "b", "find", '{"n":1.5,"q":"x"}'),
            (1, 3, "c", "find", '{"q":{"$result":"d"}}'), (1, 4, "d", "find", '{"q":{"$result":"c"}}'),
            (2, 1, "a", "gone", "{}"), (2, 2, "e", "find", "[1]"), (2, 3, None, "find", "{}"), (2, 4, "f", None, None), (2, 5, "e", "find", "{}"),
        ],
        "conv_id long, turn long, call_id string, name string, arguments string",
    )
    results = spark.createDataFrame([(1, "a", 5, "A"), (1, "b", 5, "B"), (1, "b", 6, "late"), (9, "a", 1, "?")], "conv_id long, call_id string, turn long, content string")
    tools = spark.createDataFrame([("find", [("q", "string", True), ("n", "integer", False)])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    got = {(r["conv_id"], r["call_id"]): r for r in link_tool_calls(calls, results, tools).collect()}
    assert {k: r["level"] for k, r in got.items()} == {(1, "a"): 1, (1, "b"): 0, (1, "c"): None, (1, "d"): None, (2, "a"): 0, (2, "e"): 0, (2, "f"): 0}
    assert got[1, "a"]["message"] == '{"arguments":{"n":2,"q":{"$result":"b"}},"id":"a","name":"find","result":"A"}'
    assert got[1, "a"]["faults"] == [] and got[1, "b"]["faults"] == ["n is no integer"]
    assert got[1, "c"]["faults"] == ["no result", "circular"] and got[2, "a"]["faults"] == ["unknown tool", "no result"]
    assert got[2, "e"]["faults"] == ["arguments are no JSON object", "no result"]
    assert link_tool_calls(calls.limit(0), results, tools).count() == 0
