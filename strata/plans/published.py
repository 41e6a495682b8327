"""Reporting views stored in the catalog, for whoever queries the warehouse in SQL.

The views keep no rows: each query reads the tables below them as they are then, so
rows loaded later show at once.  Publishing again replaces definitions and touches
no table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joblog import NAMESPACE as JOB_NAMESPACE
from strata.operators.joblog import TABLE as JOB_TABLE
from strata.operators.loading import Warehouse

#: The tables that views read, by the name that their definitions use.
SOURCES = {
    "facts": ("fact", "fact_coin_daily"),
    "coins": ("dim", "dim_coins"),
    "days": ("dim", "dim_date"),
    "books": ("staging", "book_works"),
    "trending": ("staging", "trending_snapshots"),
    "market": ("staging", "global_snapshots"),
    "runs": (JOB_NAMESPACE, JOB_TABLE),
}

# A run is its latest event.
_RUNS = """
SELECT id, r.* FROM (
  SELECT id, max_by(
    struct(job_name, source_api, endpoint, status, records_extracted, records_loaded, error_message, started_at, finished_at, duration_seconds),
    struct(recorded_at, event = 'finish')) AS r
  FROM {runs} GROUP BY id)
"""

VIEWS = {
    ("analytics", "daily_summary"): """
        SELECT c.coin_id, c.symbol, c.name, d.full_date, d.day_of_week, f.current_price, f.market_cap, f.market_cap_rank,
               f.total_volume, f.high_24h, f.low_24h, f.price_change_24h, f.price_change_percentage_24h
        FROM {facts} f JOIN {coins} c ON f.coin_key = c.id JOIN {days} d ON f.date_key = d.date_key
        ORDER BY d.full_date DESC, f.market_cap_rank ASC NULLS LAST, c.coin_id, f._extracted_at
    """,
    ("analytics", "top_by_market_cap"): """
        SELECT c.coin_id, c.symbol, c.name, f.current_price, f.market_cap, f.market_cap_rank, f.total_volume,
               f.price_change_percentage_24h, d.full_date
        FROM {facts} f JOIN {coins} c ON f.coin_key = c.id JOIN {days} d ON f.date_key = d.date_key
        WHERE f.market_cap_rank <= 10
        ORDER BY f.market_cap_rank, d.full_date DESC, c.coin_id
    """,
    # Facts are summed up before they meet the coins, so that one row per coin and day does.
    ("analytics", "period_performance"): """
        SELECT c.coin_id, c.symbol, c.name, d.year, d.month, d.day, p.avg_price, p.max_high, p.min_low, p.total_volume, p.data_points
        FROM (SELECT coin_key, date_key, CAST(avg(current_price) AS DECIMAL(22, 12)) AS avg_price, max(high_24h) AS max_high,
                     min(low_24h) AS min_low, sum(total_volume) AS total_volume, count(*) AS data_points
              FROM {facts} GROUP BY coin_key, date_key) p
        JOIN {coins} c ON p.coin_key = c.id JOIN {days} d ON p.date_key = d.date_key
        ORDER BY d.year DESC, d.month DESC, d.day DESC, c.coin_id
    """,
    ("analytics", "books_by_subject"): """
        SELECT subject, count(*) AS total_books, min(first_publish_year) AS earliest_published, max(first_publish_year) AS latest_published
        FROM {books} WHERE subject IS NOT NULL GROUP BY subject ORDER BY total_books DESC, subject
    """,
    ("analytics", "trending"): """
        SELECT coin_id, name, symbol, market_cap_rank, score, price_btc, _extracted_at
        FROM {trending} ORDER BY score DESC NULLS FIRST, id
    """,
    ("analytics", "global_latest"): """
        SELECT r.* FROM (
          SELECT max_by(
            struct(active_cryptocurrencies, markets, total_market_cap_usd, total_volume_usd, bitcoin_dominance_pct,
                   ethereum_dominance_pct, market_cap_change_pct_24h, updated_at, _extracted_at),
            struct(_extracted_at, id)) AS r
          FROM {market}) WHERE r IS NOT NULL
    """,
    ("metadata", "latest_jobs"): f"""
        SELECT r.id, job_name, r.source_api, r.endpoint, r.status, r.records_extracted, r.records_loaded, r.error_message,
               r.started_at, r.finished_at, r.duration_seconds
        FROM (SELECT job_name, max_by(
                struct(id, source_api, endpoint, status, records_extracted, records_loaded, error_message, started_at, finished_at, duration_seconds),
                struct(started_at, id)) AS r
              FROM ({_RUNS}) GROUP BY job_name)
    """,
    ("metadata", "load_summary"): f"""
        SELECT source_api, count(*) AS total_jobs, count_if(status = 'success') AS successful_jobs, count_if(status = 'failed') AS failed_jobs,
               sum(records_extracted) AS total_extracted, sum(records_loaded) AS total_loaded, max(finished_at) AS last_run
        FROM ({_RUNS}) WHERE status IN ('success', 'failed') GROUP BY source_api
    """,
}


def publish_views(wh: Warehouse, into: Warehouse | None = None) -> list[str]:
    """Create or replace the reporting views over the tables of ``wh``; returns their names.

    They go to the namespaces of ``into`` (default: those of ``wh`` itself), which
    are created if absent.
    """
    into = into or wh
    tables = {name: wh.name(*table) for name, table in SOURCES.items()}
    for (namespace, view), sql in VIEWS.items():
        into.create_namespace(namespace)
        wh.spark.sql(f"CREATE OR REPLACE VIEW {into.name(namespace, view)} AS {sql.format(**tables)}")
    return [f"{namespace}.{view}" for namespace, view in VIEWS]


def view_row_counts(published: Warehouse) -> DataFrame:
    """How many rows each published view gives now."""
    counts = [
        published.spark.sql(f"SELECT '{namespace}.{view}' AS view_name, count(*) AS rows_total FROM {published.name(namespace, view)}")
        for namespace, view in VIEWS
    ]
    return reduce(DataFrame.unionByName, counts).select("view_name", F.col("rows_total").cast("long").alias("rows_total"))
