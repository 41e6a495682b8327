"""JDBC scans against Spark's bundled embedded Derby (in-process, in memory)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.sources.scan import coin_window, jdbc_scan

URL = "jdbc:derby:memory:strata_scan;create=true"
DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_partitioned_jdbc_scan_and_bound_parameters(spark, capsys):
    rows = [(i, "aurelia" if i % 3 else "other", dt.datetime(2026, 1, 1) + dt.timedelta(days=i)) for i in range(1, 61)]
    df = spark.createDataFrame(rows, "id bigint, coin_id string, last_updated timestamp")
    writer = df.write.format("jdbc").option("url", URL).option("dbtable", "snaps").options(**DRIVER)
    writer.option("createTableColumnTypes", "coin_id VARCHAR(100)").mode("overwrite").save()
    read = jdbc_scan(spark, URL, "snaps", "id", 1, 60, 4, DRIVER)
    assert read.rdd.getNumPartitions() == 4
    assert read.count() == 60
    window = read.where(F.col("coin_id") == "aurelia").where(F.col("last_updated") >= dt.datetime(2026, 1, 11))
    assert window.count() == sum(1 for i, c, t in rows if c == "aurelia" and t >= dt.datetime(2026, 1, 11))
    window.explain("formatted")
    plan = capsys.readouterr().out
    assert "numPartitions=4" in plan and "(\"coin_id\" = 'aurelia')" in plan


def test_coin_window_bounds(spark):
    rows = [(1, "a", dt.datetime(2026, 1, 1)), (2, "a", dt.datetime(2026, 2, 1)), (3, "a", None), (4, "A", dt.datetime(2026, 1, 5))]
    df = spark.createDataFrame(rows, "id bigint, coin_id string, last_updated timestamp")
    for c in ("symbol", "name", "current_price", "market_cap", "market_cap_rank", "total_volume", "_extracted_at", "_loaded_at"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = coin_window(spark, df, "a", dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1))
    assert [r["id"] for r in got.collect()] == [1]
