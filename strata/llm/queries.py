"""Corpus jobs over a folder of tables, with production parameters.

Each takes ``(spark, folder)``, applies one operator to its whole table and
returns its full result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.decontaminate import benchmark_matches
from strata.llm.grammar_files import read_token_index, write_token_files
from strata.llm.hard_negatives import mine_hard_negatives
from strata.llm.licences import find_licences
from strata.llm.line_dedup import drop_repeated_lines
from strata.llm.main_text import extract_main_text
from strata.llm.near_copies import near_copy_groups
from strata.llm.packing import pack_documents
from strata.llm.text_scores import score_texts
from strata.llm.token_alignment import align_tokenizers
from strata.llm.token_ids import default_tokenizer_path
from strata.llm.toxicity import fit_toxicity, fold, toxicity_scores
from strata.llm.vectors import nearest_vectors
from strata.session import checkpoint_dir
from strata.tables import read_table


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer_path())


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids, then read back each one's place, length and checksum."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, folder, "documents"), path, default_tokenizer_path())
    return read_token_index(spark, path)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of fold 0."""
    documents = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id")) == 0
    model = fit_toxicity(documents.where(~held_out), read_table(spark, folder, "labels"))
    return toxicity_scores(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has, also with small changes."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items and places."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return near_copy_groups(read_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned without fold 1."""
    documents = read_table(spark, folder, "documents")
    return score_texts(documents.withColumn("held_out", fold(F.col("doc_id")) == 1), "held_out")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that speaks of a licence, with the licence family."""
    return find_licences(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Every seventh row takes the next label, which gives anchors near neighbours of another label.
    """
    vectors = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level vocabulary and a sentence-piece model divide every document."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(vocabularies, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, folder, "documents"), *paths)
