"""Cleaning operators on small hand-built frames, including their boundaries."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from strata import jobs
from strata.functions.json import LEAVES, PART_TEXT, flatten_py, in_parts, page_records
from strata.functions.names import clean_name
from strata.plans.notebooks import records_as_columns


def test_standardize_names_rules():
    assert clean_name("marketCapRank") == "marketcaprank"
    assert clean_name("ath.date (utc)") == "ath_date_utc"
    assert clean_name("ROI") == "roi"
    assert clean_name("_extracted_at") == "extracted_at"
    assert clean_name("Preço") == "pre_o"
    assert clean_name("Sparkline-In7d") == "sparkline_in7d"
    assert clean_name("priceChange") == "pricechange"


def test_infer_types_job_reports_nested_keys(spark, sf001):
    got = {r["column_name"]: (r["inferred_type"], r["failed"]) for r in jobs.infer_types(spark, sf001).collect()}
    assert got["roi"] == ("nested", 0)
    assert got["last_updated"][0] == "timestamp"
    assert got["current_price"][0] == "double"
    assert got["market_cap"][0] == "bigint"
    assert got["id"][0] == "string"


def test_stamp_metadata_same_time_everywhere(spark, sf001):
    rows = jobs.stamp_metadata(spark, sf001).collect()
    assert len({r["_extracted_at"] for r in rows}) == 1 and rows


def test_drop_sparse_job_matches_python(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/market_snapshots.parquet").toPandas()
    got = {r["column_name"]: (r["null_share"], r["kept"]) for r in jobs.drop_sparse_columns(spark, sf001).collect()}
    for c in pdf.columns:
        share = pdf[c].isna().sum() / len(pdf)
        assert math.isclose(got[c][0], share) and got[c][1] == (share <= 0.95)


def test_column_profile_matches_python(spark, sf001):
    df = spark.read.parquet(f"{sf001}/book_works.parquet")
    pdf = df.toPandas()
    got = jobs.column_profile(spark, sf001).orderBy("position").collect()
    assert [r["column_name"] for r in got] == df.columns
    assert [r["non_null"] for r in got] == [int(pdf[c].notna().sum()) for c in df.columns]
    assert {r["row_count"] for r in got} == {len(pdf)}
    assert got[0]["data_type"] == "bigint"


def test_standardize_names_job(spark, sf001):
    got = {r["source_name"]: (r["clean_name"], r["collides"]) for r in jobs.standardize_names(spark, sf001).collect()}
    assert got["current_price"] == ("current_price", False)
    if "Sparkline-In7d" in got:
        assert got["Sparkline-In7d"][0] == "sparkline_in7d"


def test_conform_to_target_job(spark, sf001):
    got = {r["source_name"]: r["action"] for r in jobs.conform_to_target(spark, sf001).collect()}
    assert got["id"] == "renamed" and got["current_price"] == "kept"
    assert all(a in ("renamed", "kept", "dropped") for a in got.values())


def test_records_as_columns_and_clean_records(spark, sf001):
    out = jobs.clean_records(spark, sf001)
    assert "_extracted_at" in out.columns and out.count() > 0
    types = dict(out.dtypes)
    assert types["last_updated"] == "timestamp" and types["market_cap"] == "bigint"


def test_flatten_nested_job_has_roi_leaves(spark, sf001):
    got = jobs.flatten_nested(spark, sf001).where(F.col("column_name").startswith("roi")).select("column_name").distinct()
    names = {r[0] for r in got.collect()}
    assert {"roi_currency", "roi_percentage", "roi_times"} <= names or names == {"roi"}


def test_jobs_report_removed_rows(spark, sf0001):
    removed = Observation()
    groups = jobs.dedupe_rows(spark, sf0001, removed).collect()
    assert removed.get["removed"] == sum(r["copies"] for r in groups) - len(groups)


def test_many_values_of_a_text_leave_in_small_parts():
    record = '{"id":"coin","roi":{"times":1.5,"currency":"usd"},"tags":["a","b"]}'
    records = pa.array([record] * 20_000 + [None, "no JSON"])
    parts = list(in_parts(iter([(records,)]), flatten_py, LEAVES))
    assert max(map(len, parts)) <= PART_TEXT // len(record) + 1
    leaves = pa.chunked_array(parts).to_pylist()
    assert len(leaves) == len(records)
    assert leaves[-2:] == [None, None]
    assert [tuple(leaf.values()) for leaf in leaves[0]] == flatten_py(record)


def test_pages_of_one_batch_keep_their_own_records(spark):
    pages = spark.createDataFrame([(i, f'[{{"a":{i}}},"{"x" * 2000}"]' if i % 7 else None) for i in range(1000)], "i int, body string")
    got = pages.coalesce(1).select("i", page_records(F.col("body"), F.lit("page"), F.lit("results")).alias("r")).collect()
    assert all(row["r"] == ([f'{{"a":{row["i"]}}}', f'"{"x" * 2000}"'] if row["i"] % 7 else None) for row in got)
