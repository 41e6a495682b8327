"""Profiling jobs against brute-force computations in Python."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strata import jobs
from strata.operators import profiling


def latest_pdf(spark, folder):
    return profiling.latest_per_key(spark.read.parquet(f"{folder}/market_snapshots.parquet")).toPandas()


def test_histogram_brute_force(spark, sf001):
    pdf = latest_pdf(spark, sf001)
    got = jobs.histogram(spark, sf001).toPandas()
    for col in ("current_price", "market_cap", "total_volume"):
        x = pdf[col].dropna().astype(float).to_numpy()
        lo, hi = x.min(), x.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / 30
        want = np.zeros(30, dtype=int)
        for v in x:
            b = min(int(math.floor((v - lo) / w)), 29)
            if v < lo + b * w:
                b -= 1
            elif b < 29 and v >= lo + (b + 1) * w:
                b += 1
            want[max(b, 0)] += 1
        mine = got[got.column_name == col].sort_values("bin")
        assert list(mine["bin"]) == list(range(1, 31))
        assert list(mine["count"]) == list(want)
        assert mine["count"].sum() == len(x)


def test_constant_column_histogram(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "current_price double")
    rows = profiling.histogram(df, ["current_price"]).orderBy("bin").collect()
    assert rows[0]["bin_low"] == 4.5 and rows[-1]["bin_high"] == 5.5
    assert sum(r["count"] for r in rows) == 2


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x int")
    r = profiling.describe(df, ["x"]).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)


def test_quantiles_match_percentile_over_many_ranges(spark):
    rows = [(float(n * n % 97), None if n % 3 else 7.0, None) for n in range(500)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    shares = (0.0, 0.1, 0.5, 0.99, 1.0)
    found = {r["column_name"]: (r["n"], r["q"]) for r in profiling.quantiles(df, ["a", "b", "c"], shares).collect()}
    assert set(found) == {"a", "b"}
    for column, (n, q) in found.items():
        wanted = df.selectExpr(f"count({column})", f"percentile({column}, array(0.0, 0.1, 0.5, 0.99, 1.0))").first()
        assert n == wanted[0] and q == pytest.approx(wanted[1])


def test_box_stats_empty_input(spark):
    df = spark.createDataFrame([], "price_change_percentage_24h double")
    r = profiling.box_stats(df).first()
    assert r["n"] == 0 and r["q1"] is None and r["outliers"] is None


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "a double, b double")
    got = {(r["column_a"], r["column_b"]): r["correlation"] for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert got == {("a", "a"): 1.0, ("a", "b"): None, ("b", "a"): None, ("b", "b"): None}


def test_price_quantiles_rank_bound(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/market_snapshots.parquet").toPandas()
    got = jobs.price_quantiles_approx(spark, sf001).toPandas()
    assert len(got) == pdf.dropna(subset=["current_price"]).coin_id.nunique()
    for _, row in got.iterrows():
        prices = sorted(float(p) for p in pdf[pdf.coin_id == row.coin_id].current_price.dropna())
        n = len(prices)
        assert row.n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = float(row[col])
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_coins_within_five_percent(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/market_snapshots.parquet").toPandas()
    ts = pdf._extracted_at
    pdf["d"] = (ts.dt.tz_convert("UTC") if ts.dt.tz is not None else ts).dt.date
    exact = pdf.groupby("d").agg(rows=("coin_id", "size"), coins=("coin_id", "nunique"))
    got = jobs.distinct_coins_approx(spark, sf001).toPandas().set_index("extract_date")
    assert len(got) == len(exact)
    for d, row in exact.iterrows():
        assert got.loc[d, "rows"] == row.rows
        assert abs(got.loc[d, "coins"] - row.coins) <= 0.05 * row.coins and got.loc[d, "coins"] <= row.rows


def test_primary_author_cases(spark):
    # Author lists made up for the test.
    books = spark.createDataFrame(
        [(1, "[]"), (2, "[{}]"), (3, '[{"name":null}]'), (4, '[{"name":" X "},{"name":"Y"}]'), (5, '[{"name":'), (6, None), (7, '{"name":"Z"}'), (8, '[{"name":5}]')],
        "id long, authors string",
    )
    got = {r["id"]: r["primary_author"] for r in profiling.primary_author(books).collect()}
    assert got == {1: None, 2: "Unknown", 3: None, 4: " X ", 5: None, 6: None, 7: None, 8: None}


def test_latest_per_key_null_time_wins(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(1, "a", dt.datetime(2026, 1, 2)), (2, "a", None), (3, "b", dt.datetime(2026, 1, 1)), (4, "b", dt.datetime(2026, 1, 1))],
        "id long, coin_id string, last_updated timestamp",
    )
    got = {r["coin_id"]: r["id"] for r in profiling.latest_per_key(df, columns=("id", "coin_id", "last_updated")).collect()}
    assert got == {"a": 2, "b": 4}


def test_notebooks_cover_every_section(spark, sf001):
    market = {r["section"] for r in jobs.market_notebook(spark, sf001).select("section").distinct().collect()}
    assert {"describe", "histogram", "box_stats", "correlation", "top_ranked", "ath_distance"} <= market
    books = {r["section"] for r in jobs.books_notebook(spark, sf001).select("section").distinct().collect()}
    assert {"subject_counts", "decade_counts", "top_authors", "flag_shares", "catalog_summary"} <= books
