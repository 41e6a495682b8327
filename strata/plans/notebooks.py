"""Exploration workloads and the warehouse lifecycle walk-through.

The workloads run every analysis of a notebook over the whole tables and
return one long result: ``section`` names the analysis and ``row`` holds
one of its rows as JSON text.  The latest snapshot per coin is
checkpointed once and shared by every market analysis.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import profiling, views
from strata.operators.cleaning import json_column_types
from strata.operators.loading import Warehouse
from strata.schemas import QUARANTINE_TABLES, TABLES
from strata.session import materialize


def records_as_columns(records: DataFrame) -> DataFrame:
    """JSON object records as a table with one column per top-level key.

    Keys and their types are profiled first (one small aggregate): numbers
    become numeric columns, all else text; nested values stay JSON text.
    """
    members = records.select(F.explode(F.from_json(F.col("record"), "map<string,variant>")).alias("column_name", "v"))
    types = json_column_types(members.select("column_name", F.to_json("v").alias("value")))
    m = F.from_json(F.col("record"), "map<string,string>")
    return records.select(*[F.try_element_at(m, F.lit(k)).try_cast(types[k]).alias(k) for k in sorted(types)])


def _section(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row"))


def _union(parts) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def market_notebook(tables: dict[str, DataFrame]) -> DataFrame:
    """Latest snapshot per coin, then profile, describe, top-k, histograms,
    box stats, direction labels, all-time-high distance and correlations,
    plus the coin-list, global, trending and job-log views."""
    latest = materialize(profiling.latest_per_key(tables["market_snapshots"]))
    top = profiling.top_ranked_coins(latest)
    listings = tables["coin_listings"]
    return _union(
        [
            _section("profile", profiling.column_profile(latest)),
            _section("describe", profiling.describe(latest)),
            _section("top_ranked", top),
            _section("top_volume", profiling.top_volume_coins(latest)),
            _section("histogram", profiling.histogram(latest)),
            _section("box_stats", profiling.box_stats(latest)),
            _section("price_direction", profiling.price_direction(top)),
            _section("ath_distance", profiling.ath_distance(top)),
            _section("correlation", profiling.correlation_matrix(latest)),
            _section("key_cardinality", profiling.key_cardinality(listings)),
            _section("length_distribution", profiling.length_distribution(listings)),
            _section("global_latest", views.global_latest(tables["global_snapshots"])),
            _section("trending", views.trending_by_rank(tables["trending_snapshots"])),
            _section("recent_jobs", views.recent_jobs(tables["job_runs"])),
            _section("load_summary", views.load_summary(tables["job_runs"])),
        ]
    )


def books_notebook(books: DataFrame) -> DataFrame:
    """Profile, subject counts, decades, year stats, primary and top authors,
    flag shares and the catalogue summary of the staged books."""
    return _union(
        [
            _section("profile", profiling.column_profile(books)),
            _section("describe", profiling.describe(books)),
            _section("subject_counts", profiling.value_counts(books, "subject")),
            _section("decade_counts", profiling.decade_counts(books)),
            _section("year_stats", profiling.year_stats(books)),
            _section("primary_author", profiling.value_counts(profiling.primary_author(books), "primary_author")),
            _section("top_authors", profiling.top_authors(books, 15)),
            _section("most_edited", profiling.most_edited_books(books)),
            _section("flag_shares", profiling.flag_shares(books)),
            _section("catalog_summary", profiling.catalog_summary(books)),
        ]
    )


def lifecycle_report(wh: Warehouse, snapshots: DataFrame, listings: DataFrame, run_time) -> DataFrame:
    """Create every table, load the star schema, then truncate and drop along foreign keys.

    One row per step and table with the observed value (existence as 0/1,
    column or row counts).
    """
    from strata.plans.refresh import load_calendar, load_dimension, load_facts

    rows: list[tuple[str, str, int]] = []
    declared = {**TABLES, **QUARANTINE_TABLES}
    for ns, t in declared:
        rows.append(("exists_before", f"{ns}.{t}", int(wh.exists(ns, t))))
    wh.create_all()
    for ns, t in declared:
        rows.append(("exists_after_create", f"{ns}.{t}", int(wh.exists(ns, t))))
        rows.append(("columns", f"{ns}.{t}", len(wh.columns(ns, t))))
    load_calendar(wh)
    load_dimension(wh, listings, run_time)
    load_facts(wh, snapshots, run_time)
    for ns, t in (("dim", "dim_date"), ("dim", "dim_coins"), ("fact", "fact_coin_daily")):
        rows.append(("rows_loaded", f"{ns}.{t}", wh.table(ns, t).count()))
    wh.truncate("dim", "dim_coins", cascade=True)
    for ns, t in (("dim", "dim_coins"), ("fact", "fact_coin_daily"), ("dim", "dim_date")):
        rows.append(("rows_after_truncate_dim_coins", f"{ns}.{t}", wh.table(ns, t).count()))
    wh.drop("dim", "dim_date", cascade=True)
    for ns, t in (("dim", "dim_date"), ("fact", "fact_coin_daily"), ("fact", "fact_events"), ("dim", "dim_coins")):
        rows.append(("exists_after_drop_dim_date", f"{ns}.{t}", int(wh.exists(ns, t))))
    return wh.spark.createDataFrame(rows, "step string, table_name string, value bigint")
