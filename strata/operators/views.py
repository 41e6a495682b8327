"""Reporting views over the staged tables and the job log.

Per-group "latest row" views use a partial ``max_by`` aggregate, so one
busy job or coin never funnels all of its rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GLOBAL_COLUMNS = (
    "active_cryptocurrencies",
    "markets",
    "total_market_cap_usd",
    "total_volume_usd",
    "bitcoin_dominance_pct",
    "ethereum_dominance_pct",
    "market_cap_change_pct_24h",
    "updated_at",
    "_extracted_at",
)

JOB_COLUMNS = (
    "id",
    "job_name",
    "source_api",
    "endpoint",
    "status",
    "records_extracted",
    "records_loaded",
    "error_message",
    "started_at",
    "finished_at",
    "duration_seconds",
)

RECENT_JOB_COLUMNS = (
    "id",
    "job_name",
    "source_api",
    "status",
    "records_extracted",
    "records_loaded",
    "started_at",
    "finished_at",
    "duration_seconds",
)


def books_by_subject(books: DataFrame) -> DataFrame:
    """Per non-null subject: row count and earliest and latest non-null first-publication year."""
    return (
        books.where(F.col("subject").isNotNull())
        .groupBy("subject")
        .agg(
            F.count(F.lit(1)).alias("total_books"),
            F.min("first_publish_year").cast("int").alias("earliest_published"),
            F.max("first_publish_year").cast("int").alias("latest_published"),
        )
        .orderBy(F.col("total_books").desc(), "subject")
    )


def trending(trend: DataFrame) -> DataFrame:
    """All trending history, highest score first with null scores first."""
    return trend.orderBy(F.col("score").desc_nulls_first(), "id").select(
        "coin_id", "name", "symbol", "market_cap_rank", "score", "price_btc", "_extracted_at"
    )


def trending_by_rank(trend: DataFrame) -> DataFrame:
    """Trending history ordered by market-cap rank, null ranks last."""
    return trend.orderBy(F.col("market_cap_rank").asc_nulls_last(), "id").select(
        "coin_id", "name", "symbol", "market_cap_rank", "score"
    )


def global_latest(snapshots: DataFrame) -> DataFrame:
    """The global snapshot with the greatest extraction time (ties: highest id)."""
    return snapshots.agg(
        F.max_by(F.struct(*GLOBAL_COLUMNS), F.struct("_extracted_at", "id")).alias("_r")
    ).where(F.col("_r").isNotNull()).select("_r.*")


def latest_jobs(jobs: DataFrame) -> DataFrame:
    """Latest run of each job by start time (ties: highest id), running ones included."""
    rest = [c for c in JOB_COLUMNS if c != "job_name"]
    return (
        jobs.groupBy("job_name")
        .agg(F.max_by(F.struct(*rest), F.struct("started_at", "id")).alias("_r"))
        .select("job_name", "_r.*")
        .select(*JOB_COLUMNS)
    )


def recent_jobs(jobs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most recently started of the latest runs per job, newest first."""
    return (
        latest_jobs(jobs)
        .orderBy(F.col("started_at").desc(), F.col("id").desc())
        .limit(k)
        .select(*RECENT_JOB_COLUMNS)
    )


def load_summary(jobs: DataFrame) -> DataFrame:
    """Per source (null its own group), over finished runs: counts, record sums and last finish."""
    done = jobs.where(F.col("status").isin("success", "failed"))
    return done.groupBy("source_api").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_if(F.col("status") == "success").alias("successful_jobs"),
        F.count_if(F.col("status") == "failed").alias("failed_jobs"),
        F.sum(F.col("records_extracted").cast("long")).alias("total_extracted"),
        F.sum(F.col("records_loaded").cast("long")).alias("total_loaded"),
        F.max("finished_at").alias("last_run"),
    )


# Reference SQL (DuckDB) over the staged tables registered as views.

BOOKS_BY_SUBJECT_SQL = """
SELECT subject, count(*) AS total_books,
       CAST(min(first_publish_year) AS INTEGER) AS earliest_published,
       CAST(max(first_publish_year) AS INTEGER) AS latest_published
FROM book_works WHERE subject IS NOT NULL
GROUP BY subject ORDER BY total_books DESC, subject
"""

TRENDING_SQL = """
SELECT coin_id, name, symbol, market_cap_rank, score, price_btc, _extracted_at
FROM trending_snapshots ORDER BY score DESC NULLS FIRST, id
"""

TRENDING_BY_RANK_SQL = """
SELECT coin_id, name, symbol, market_cap_rank, score
FROM trending_snapshots ORDER BY market_cap_rank ASC NULLS LAST, id
"""

GLOBAL_LATEST_SQL = """
SELECT active_cryptocurrencies, markets, total_market_cap_usd, total_volume_usd, bitcoin_dominance_pct,
       ethereum_dominance_pct, market_cap_change_pct_24h, updated_at, _extracted_at
FROM global_snapshots ORDER BY _extracted_at DESC, id DESC LIMIT 1
"""

LATEST_JOBS_SQL = """
SELECT id, job_name, source_api, endpoint, status, records_extracted, records_loaded, error_message,
       started_at, finished_at, duration_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY started_at DESC, id DESC) AS rn FROM job_runs)
WHERE rn = 1
"""

RECENT_JOBS_SQL = f"""
SELECT id, job_name, source_api, status, records_extracted, records_loaded, started_at, finished_at, duration_seconds
FROM ({LATEST_JOBS_SQL}) ORDER BY started_at DESC, id DESC LIMIT 20
"""

LOAD_SUMMARY_SQL = """
SELECT source_api, count(*) AS total_jobs,
       count(*) FILTER (WHERE status = 'success') AS successful_jobs,
       count(*) FILTER (WHERE status = 'failed') AS failed_jobs,
       CAST(sum(records_extracted) AS BIGINT) AS total_extracted,
       CAST(sum(records_loaded) AS BIGINT) AS total_loaded,
       max(finished_at) AS last_run
FROM job_runs WHERE status IN ('success', 'failed') GROUP BY source_api
"""


def trending_history(trend: DataFrame) -> DataFrame:
    """Per trending coin: appearances, extractions it trended in, best and mean score, first and last seen.

    A partial aggregate per coin, so a coin that trends in most extractions
    is reduced map-side.  Most appearances first.
    """
    return (
        trend.groupBy("coin_id")
        .agg(
            F.count(F.lit(1)).alias("appearances"),
            F.count_distinct("_extracted_at").alias("extractions"),
            F.min("score").alias("best_score"),
            F.avg(F.col("score").cast("double")).alias("mean_score"),
            F.min("_extracted_at").alias("first_seen"),
            F.max("_extracted_at").alias("last_seen"),
        )
        .orderBy(F.col("appearances").desc(), "coin_id")
    )


def coin_renames(listings: DataFrame) -> DataFrame:
    """Symbol or name changes of each coin between consecutive coin-list extractions.

    Each extraction's listing of a coin is first reduced to one row (highest
    staging id), so the per-coin window holds one row per extraction: its
    size is bounded by the number of extractions, not by the coin's rows.
    """
    per_extraction = (
        listings.groupBy("coin_id", "_extracted_at")
        .agg(F.max_by(F.struct("symbol", "name"), F.col("id")).alias("_r"))
        .select("coin_id", "_extracted_at", "_r.*")
    )
    w = Window.partitionBy("coin_id").orderBy("_extracted_at")
    with_prev = per_extraction.select(
        "coin_id",
        "_extracted_at",
        "symbol",
        "name",
        F.lag("symbol").over(w).alias("from_symbol"),
        F.lag("name").over(w).alias("from_name"),
        F.lag("_extracted_at").over(w).alias("_prev"),
    )
    changed = F.col("_prev").isNotNull() & (
        ~F.col("symbol").eqNullSafe(F.col("from_symbol")) | ~F.col("name").eqNullSafe(F.col("from_name"))
    )
    return with_prev.where(changed).select(
        "coin_id",
        "from_symbol",
        F.col("symbol").alias("to_symbol"),
        "from_name",
        F.col("name").alias("to_name"),
        F.col("_extracted_at").alias("changed_at"),
    )


TRENDING_HISTORY_SQL = """
SELECT coin_id, count(*) AS appearances, count(DISTINCT _extracted_at) AS extractions,
       min(score) AS best_score, avg(CAST(score AS DOUBLE)) AS mean_score,
       min(_extracted_at) AS first_seen, max(_extracted_at) AS last_seen
FROM trending_snapshots GROUP BY coin_id ORDER BY appearances DESC, coin_id
"""

COIN_RENAMES_SQL = """
WITH per_extraction AS (
  SELECT coin_id, _extracted_at, symbol, name FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id, _extracted_at ORDER BY id DESC) AS rn FROM coin_listings)
  WHERE rn = 1
),
with_prev AS (
  SELECT coin_id, _extracted_at, symbol, name,
         lag(symbol) OVER (PARTITION BY coin_id ORDER BY _extracted_at) AS from_symbol,
         lag(name) OVER (PARTITION BY coin_id ORDER BY _extracted_at) AS from_name,
         lag(_extracted_at) OVER (PARTITION BY coin_id ORDER BY _extracted_at) AS prev
  FROM per_extraction
)
SELECT coin_id, from_symbol, symbol AS to_symbol, from_name, name AS to_name, _extracted_at AS changed_at
FROM with_prev
WHERE prev IS NOT NULL AND (symbol IS DISTINCT FROM from_symbol OR name IS DISTINCT FROM from_name)
"""
