"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression on single words and word pairs tells the licence family of
a paragraph.  It learns from the notices below and from all ordinary paragraphs of
the corpus: those that neither speak of a licence nor resemble a notice.  A family counts only if its probability is above what ordinary
paragraphs reach, and if the paragraph has most word pairs of one of the
family's notices; otherwise the paragraph's licence is unknown.

A paragraph is a line, or all lines up to the next blank one if a notice is
wrapped over them.  Only texts with enough word pairs of a notice can be confirmed,
so the pairs are compared first and the classifier sees what they leave.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.session import materialize

#: Usual notices of each licence family.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "Released under MIT.",
        "Distributed under MIT.",
        "Licensed under MIT.",
        "Veröffentlicht unter der MIT-Lizenz.",
        "Distribuito con licenza MIT.",
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability",
        "Licensed under the MIT license.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Distributed under the Apache 2.0 license.",
        "Released under Apache 2.0.",
        "Veröffentlicht unter der Apache-Lizenz 2.0.",
        "Distribuito con licenza Apache 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GPL, version 2 or later.",
        "Distributed under GPLv3.",
        "Released under GPLv3.",
        "Distributed under GPLv2.",
        "Released under GPLv2.",
        "Released under the GPL.",
        "Veröffentlicht unter der GPL-Lizenz.",
        "Distribuito con licenza GPL.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Released under BSD.",
        "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc0": [
        "Released into the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ],
}
#: A paragraph that speaks of such things is reported even if its licence is unknown.
SUBJECTS = r"(?i)licen[cstz]|lizen[sz]|copyright|public domain|rights reserved|permission is|redistribut|spdx"
#: What the classifier knows of a paragraph: which words and pairs of the notices it has, and its share of other words in eighths.
FEATURES = ("known_words", "known_pairs", "foreign")
#: Share of ordinary paragraphs that may look like a notice, and of a notice's word pairs that must be there.
FALSE_SHARE, LEAST_PAIRS = 0.01, 0.6
#: Steps in which the probabilities of ordinary paragraphs are counted.
STEPS = 10_000
#: Rows that a task of the regression reads.
PART_ROWS = 20_000


def paragraphs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (from 0) and ``text`` of every line."""
    lines = F.posexplode(F.split("text", "\n")).alias("paragraph", "text")
    return documents.select(F.col("doc_id"), lines)


def blocks(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (its first line, from 0) and ``lines`` of every run of lines between blank ones."""
    lines = F.split("text", "\n")
    blank = F.transform(lines, lambda line: ~line.rlike(r"\S"))
    starts = F.filter(
        F.sequence(F.lit(0), F.size("all") - 1),
        lambda i: ~F.get(F.col("blank"), i) & ((i == 0) | F.get(F.col("blank"), i - 1)),
    )
    ends = F.filter(
        F.sequence(F.lit(0), F.size("all") - 1),
        lambda i: ~F.get(F.col("blank"), i) & F.coalesce(F.get(F.col("blank"), i + 1), F.lit(True)),
    )
    places = documents.where("text is not null").select("doc_id", lines.alias("all"), blank.alias("blank"))
    runs = places.select("doc_id", "all", F.explode(F.arrays_zip(starts.alias("first"), ends.alias("last"))).alias("run"))
    return runs.select(
        "doc_id", F.col("run.first").alias("paragraph"), F.slice("all", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + 1).alias("lines")
    )


def word_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words, in lower case without punctuation."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda word: word != "")

    def pairs(words: Column) -> Column:
        following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
        found = F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b))
        return F.array_distinct(F.slice(found, 1, F.greatest(F.size(words) - 1, F.lit(0))))

    # As an element of an array the words are split once, however often they are used.
    return F.get(F.transform(F.array(words), pairs), F.lit(0))


def find_licences(documents: DataFrame) -> DataFrame:
    """Every paragraph that is a notice or speaks of a licence, with its family.

    ``documents`` needs ``doc_id`` and ``text``.  Gives ``doc_id``,
    ``paragraph`` (its first line, from 0), ``licence`` (a key of ``NOTICES`` or "unknown"), the
    classifier's ``probability`` for its best family and ``likeness``, the share
    of a notice's word pairs found.  Null and empty texts have no paragraphs;
    repeated rows are judged each on its own.
    """
    spark = documents.sparkSession
    families = sorted(NOTICES)
    known = spark.createDataFrame([(f, text) for f in families for text in NOTICES[f]], "family string, text string")
    vocabulary = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}.]+|\.(?!\d)"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        CountVectorizer(inputCol="words", outputCol="known_words", binary=True),
        CountVectorizer(inputCol="pairs", outputCol="known_pairs", binary=True),
    ]).fit(known)
    assembler = VectorAssembler(inputCols=[*FEATURES], outputCol="features")

    def described(rows: DataFrame) -> DataFrame:
        own = F.size(F.unwrap_udt("known_words")["indices"]) / F.greatest(F.size(F.array_distinct("words")), F.lit(1))
        return vocabulary.transform(rows).withColumn("foreign", F.ceil(8 * (1 - own)) / 8).drop("words", "pairs")

    # Paragraphs alike in all features count as one row that weighs as much as all of them.
    lines = paragraphs(documents.where("text is not null")).where(~F.col("text").rlike(SUBJECTS) & (F.length("text") > 0))
    ordinary = described(lines.select("text")).groupBy(*FEATURES).agg(F.count("*").alias("n"))
    ordinary = ordinary.where(~_like_a_notice(vocabulary.stages[-1].vocabulary, _notice_pairs(known, families))).persist()
    # Notices are few; together they weigh as much as ordinary text.
    kinds, total = ordinary.agg(F.count("*"), F.sum("n")).first()
    weight = (total or 1) / sum(map(len, NOTICES.values()))
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double")
    learned = described(known).select(*FEATURES, label.alias("label"), F.lit(weight).alias("weight")).unionByName(
        ordinary.select(*FEATURES, F.lit(0.0).alias("label"), F.col("n").cast("double").alias("weight"))
    )
    # Every step of the regression starts a task for each part.
    learned = learned.coalesce(1 + kinds // PART_ROWS)
    regression = LogisticRegression(weightCol="weight", regParam=0.002, elasticNetParam=0.5, maxIter=60, family="multinomial")
    model = regression.fit(assembler.transform(learned))

    def classified(rows: DataFrame) -> DataFrame:
        """Add the best family and its probability to described rows."""
        chances = F.slice(vector_to_array("probability"), 2, len(families))
        scored = model.transform(assembler.transform(rows)).withColumn("chances", chances)
        best = F.array_max("chances")
        place = F.array_position("chances", best).cast("int")
        others = [name for name in rows.columns if name not in FEATURES]
        return scored.select(*others, best.alias("probability"), F.element_at(F.array(*map(F.lit, families)), place).alias("family"))

    # In steps, so that the exact share needs a bounded number of values.
    step = F.ceil(F.col("probability") * STEPS) / STEPS
    usual = classified(ordinary).agg(F.percentile(step, F.lit(1 - FALSE_SHARE), F.col("n"))).first()[0]
    ordinary.unpersist()
    # Notices are a fixed, short list.
    notices = _notice_pairs(known, families)
    samples = {f: [F.array(*map(F.lit, row)) for row in rows] for f, rows in notices.items()}
    telling = {pair for rows in notices.values() for row in rows for pair in _telling(row)}
    whole = F.array_join("lines", " ")
    possible = blocks(documents).where(whole.rlike(SUBJECTS) | F.arrays_overlap(word_pairs(whole), F.array(*map(F.lit, sorted(telling)))))
    # A block's number keeps repeated rows apart.
    possible = materialize(possible.withColumn("block", F.monotonically_increasing_id()))
    single = possible.select("doc_id", "block", "paragraph", F.posexplode("lines").alias("line", "text"), F.lit(False).alias("wrapped"))
    joined = possible.where(F.size("lines") > 1).select("doc_id", "block", "paragraph", F.lit(0).alias("line"), whole.alias("text"), F.lit(True).alias("wrapped"))
    noticed = single.unionByName(joined).withColumn("found", word_pairs(F.col("text")))
    speaks = F.col("text").rlike(SUBJECTS)
    noticed = classified(described(noticed.where(speaks | F.arrays_overlap("found", F.array(*map(F.lit, sorted(telling)))))))
    likeness = F.coalesce(*[
        F.when(F.col("family") == f, F.array_max(F.array(*[F.size(F.array_intersect("found", s)) / F.size(s) for s in samples[f]])))
        for f in families
    ])
    confirmed = (F.col("probability") > (usual or 0.0)) & (F.col("likeness") >= LEAST_PAIRS)
    judged = noticed.withColumn("likeness", likeness).withColumn("confirmed", confirmed).withColumn("speaks", speaks).drop("found", "text")
    # A wrapped notice counts once, and only where no line is a notice by itself.
    own = Window.partitionBy("block")
    by_line = F.max(F.col("confirmed") & ~F.col("wrapped")).over(own)
    by_block = F.max(F.col("confirmed") & F.col("wrapped")).over(own) & ~by_line
    reported = F.when(F.col("by_block"), F.col("wrapped")).otherwise(~F.col("wrapped") & (F.col("confirmed") | F.col("speaks")))
    return judged.withColumn("by_block", by_block).where(reported).select(
        "doc_id", (F.col("paragraph") + F.col("line")).alias("paragraph"),
        F.when(F.col("confirmed"), F.col("family")).otherwise("unknown").alias("licence"), "probability", "likeness",
    )


def _telling(pairs: list[str]) -> list[str]:
    """So many of a notice's pairs that one is there, or too many are missing; long ones are rare in other text."""
    return sorted(pairs, key=len)[-int((1 - LEAST_PAIRS) * len(pairs) + 1e-9) - 1 :]


def _like_a_notice(vocabulary: list[str], notices: dict[str, list[list[str]]]) -> Column:
    """Whether ``known_pairs`` holds enough pairs of any notice to confirm it."""
    number = {pair: i for i, pair in enumerate(vocabulary)}
    found = F.unwrap_udt("known_pairs")["indices"]
    rows = [row for family in notices.values() for row in family]
    telling = F.array(*map(F.lit, sorted({number[pair] for row in rows for pair in _telling(row)})))
    numbered = F.array(*[F.array(*[F.lit(number[pair]) for pair in row]) for row in rows])
    return F.arrays_overlap(found, telling) & F.exists(
        numbered, lambda notice: F.size(F.array_intersect(found, notice)) >= LEAST_PAIRS * F.size(notice)
    )


def _notice_pairs(known: DataFrame, families: list[str]) -> dict[str, list[list[str]]]:
    rows = known.select("family", word_pairs(F.col("text")).alias("pairs")).collect()
    return {f: [row["pairs"] for row in rows if row["family"] == f] for f in families}
