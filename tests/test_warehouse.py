"""Loads, merges, keys, the star schema and the job log: semantics and rerun safety."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.operators import loading
from strata.operators.loading import Warehouse

RUN = dt.datetime(2026, 7, 1)


def fresh(spark) -> Warehouse:
    return Warehouse(spark, prefix=f"t{uuid.uuid4().hex[:8]}_")


def test_merge_semantics(spark):
    target = spark.createDataFrame(
        [(1, "a", "A", "img-a", RUN), (2, "b", "B", "img-b", RUN)],
        "id bigint, coin_id string, symbol string, image_url string, _loaded_at timestamp",
    )
    batch = spark.createDataFrame([("a", None), ("c", "C"), (None, "N")], "coin_id string, symbol string")
    later = dt.datetime(2026, 8, 1)
    rows = {r["coin_id"]: r for r in loading.merge(target, batch, ["coin_id"], run_time=later).collect()}
    assert rows["a"]["symbol"] is None and rows["a"]["image_url"] == "img-a" and rows["a"]["id"] == 1
    assert rows["a"]["_loaded_at"] == later
    assert rows["b"]["symbol"] == "B" and rows["b"]["_loaded_at"] == RUN
    assert rows["c"]["id"] > 2 and rows["c"]["image_url"] is None
    assert rows[None]["id"] > 2 and rows[None]["id"] != rows["c"]["id"]


def _sf(spark):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_assign_ids_do_not_depend_on_partitioning(spark):
    keys = spark.createDataFrame([(f"k{i:03d}",) for i in range(200)], "coin_id string")
    a = {r["coin_id"]: r["id"] for r in loading.assign_ids(keys.repartition(7), ["coin_id"], 100).collect()}
    b = {r["coin_id"]: r["id"] for r in loading.assign_ids(keys.repartition(2).union(keys), ["coin_id"], 100).collect()}
    assert a == b and sorted(a.values()) == list(range(101, 301))


def test_surrogate_keys_continue_after_registry(spark, sf001):
    got = jobs.surrogate_keys(spark, sf001).collect()
    top = spark.read.parquet(f"{sf001}/coin_registry.parquet").agg(F.max("id")).first()[0]
    assert sorted(r["id"] for r in got) == list(range(top + 1, top + 1 + len(got)))


def test_bulk_load_modes(spark):
    wh = fresh(spark)
    wh.create_namespaces()
    name = wh.name("staging", "t")
    batch = spark.createDataFrame([(1, "test")], "id long, name string")
    empty = spark.createDataFrame([], "id long, name string")
    assert loading.bulk_load(batch, name) == 1
    assert loading.bulk_load(batch, name, "append") == 1
    assert spark.table(name).count() == 2
    assert loading.bulk_load(empty, name, "replace") == 0
    assert spark.table(name).count() == 2
    assert loading.bulk_load(batch, name, "replace") == 1
    assert spark.table(name).count() == 1
    assert loading.bulk_load(empty, name, "fail") == 0
    with pytest.raises(Exception):
        loading.bulk_load(batch, name, "fail")
    with pytest.raises(ValueError):
        loading.bulk_load(batch, name, "upsert")


def test_sql_scan_binds_parameters(spark, sf001):
    from strata.sources.scan import coin_window

    snaps = spark.read.parquet(f"{sf001}/market_snapshots.parquet")
    tricky = "x' OR '1'='1"
    assert coin_window(spark, snaps, tricky, dt.datetime(2020, 1, 1), dt.datetime(2030, 1, 1)).count() == 0


def test_assign_ids_follows_key_order_whatever_the_partitions(spark):
    names = [f"k{i:03d}" for i in range(50)]
    keys = spark.createDataFrame([(name,) for name in names], "coin_id string")
    for spread in (keys.coalesce(1), keys.repartition(5)):
        got = {r["coin_id"]: r["id"] for r in loading.assign_ids(spread, ["coin_id"], 7).collect()}
        assert got == {name: 8 + i for i, name in enumerate(names)}


def test_scale_settings_size_partitions():
    from strata.session import scale_settings

    s = scale_settings(100 * 1024**4)
    assert int(s["spark.sql.shuffle.partitions"]) == 409600
    assert scale_settings(1, cores=8)["spark.sql.shuffle.partitions"] == "16"


def test_merge_repeated_keys_need_an_order(spark):
    target = spark.createDataFrame([(1, "a", "A")], "id bigint, coin_id string, symbol string")
    batch = spark.createDataFrame([("a", "X", 1), ("a", "Y", 2)], "coin_id string, symbol string, seq int")
    with pytest.raises(ValueError, match="repeats keys"):
        loading.merge(target, batch.drop("seq"), ["coin_id"], id_col="id")
    rows = loading.merge(target, batch, ["coin_id"], ["symbol"], id_col="id", order_by=["seq"]).collect()
    assert [(r["id"], r["symbol"]) for r in rows] == [(1, "Y")]


def test_upsert_reports_the_rows_of_its_batch(spark, sf0001):
    from compare import duck
    from pyspark.sql import Observation

    seen = Observation()
    jobs.upsert(spark, sf0001, seen).count()
    latest = "SELECT count(DISTINCT coin_id) FROM coin_listings WHERE _extracted_at = (SELECT max(_extracted_at) FROM coin_listings)"
    assert seen.get["rows"] == duck(sf0001).execute(latest).fetchone()[0]
