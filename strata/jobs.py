"""Runnable jobs: each takes a Spark session and the folder of staged tables.

Every function here reads the staged tables it needs from ``folder`` (one
``<table>.parquet`` per table), runs one operator or plan of the library
over the whole tables, and returns the result as a DataFrame.  Jobs that
write (loads, merges, refreshes, quarantines, the job log) write into a
fresh warehouse of their own in the session catalog, so repeated calls
never see each other's tables.  Jobs with a ``prefix`` parameter go on in the
warehouse of that prefix when it is given, as after a stop.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import vget
from strata.functions.time import epoch_seconds_to_timestamp, iso_timestamp
from strata.operators import cleaning, joblog, loading, market, profiling, records, views, warehouse
from strata.operators.joblog import NAMESPACE as JOB_NS
from strata.operators.joblog import TABLE as JOB_TABLE
from strata.operators.joblog import job_table, replay_events
from strata.operators.loading import Warehouse
from strata.plans import daily, ingest, notebooks, published, refresh
from strata.schemas import SNAPSHOT_LENGTH_LIMITS
from strata.session import run_token, use_utc
from strata.sources import landing, responses, rest, scan
from strata.sources.chains import replay_chains
from strata.tables import STAGED_TABLES, read_table

# Parameters of the bound-parameter scan job: one coin over a time range.
SCAN_COIN = "aurelia"
SCAN_START = datetime(2026, 2, 1, tzinfo=timezone.utc)
SCAN_STOP = datetime(2026, 3, 1, tzinfo=timezone.utc)

# Expected and required columns checked by the schema validation job.
EXPECTED_COLUMNS = ("coin_id", "symbol", "name", "current_price", "market_cap_rank", "last_updated", "image_url")
REQUIRED_COLUMNS = ("coin_id", "current_price", "last_updated")


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def scratch_warehouse(spark: SparkSession, job: str, prefix: str | None = None) -> Warehouse:
    """The warehouse named by ``prefix``, or a fresh, empty one for one job run."""
    return Warehouse(spark, prefix=prefix or f"strata_{job}_{run_token()}_")


def market_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the '/coins/markets' chains, each read under its own paging mode."""
    resp = _read(spark, folder, "api_responses")
    return responses.read_chains(resp.where(F.col("endpoint") == "/coins/markets")).records


def _latest(spark, folder) -> DataFrame:
    return profiling.latest_per_key(_read(spark, folder, "market_snapshots"))


def _single_page_records(spark, folder, endpoint: str) -> DataFrame:
    resp = _read(spark, folder, "api_responses").where(F.col("endpoint") == endpoint)
    return responses.read_chains(resp).records


# --- sources -------------------------------------------------------------


def rest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All records of every recorded request chain under its own paging mode."""
    chains = responses.read_chains(_read(spark, folder, "api_responses"))
    return responses.records_columns(chains.records, with_mode=True)


def _mode_job(mode: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        chains = responses.read_mode(_read(spark, folder, "api_responses"), mode)
        return responses.records_columns(chains.records)

    job.__name__ = f"rest_{mode}_pages"
    job.__doc__ = f"Records of the '{mode}'-paged request chains."
    return job


rest_single_page = _mode_job("none")
rest_offset_pages = _mode_job("offset")
rest_cursor_pages = _mode_job("cursor")
rest_link_pages = _mode_job("link")
rest_numbered_pages = _mode_job("page")


def raw_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land every successful response unchanged; a rerun lands nothing twice."""
    wh = scratch_warehouse(spark, "landing")
    resp = _read(spark, folder, "api_responses")
    landing.land_responses(wh, resp)
    return landing.landed(wh)


def ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Requests made and records extracted per source and endpoint."""
    resp = _read(spark, folder, "api_responses")
    return landing.ingest_stats(resp, responses.read_chains(resp).records)


def rest_live_scan(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Read every chain of the request table from the recorded API and land each attempt once."""
    wh = scratch_warehouse(spark, "live", prefix)
    replies = _read(spark, folder, "api_replies")
    return rest.land_chains(
        wh, _read(spark, folder, "api_requests"), lambda requests: replay_chains(requests, replies), _now()
    )


def sql_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots of one coin over a time range, through a query with bound parameters."""
    snaps = _read(spark, folder, "market_snapshots")
    return scan.coin_window(spark, snaps, SCAN_COIN, SCAN_START, SCAN_STOP)


def fanout_tagged_union(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed work tagged with its subject, duplicates kept."""
    chains = ingest.subject_listings(_read(spark, folder, "api_responses"))
    works = ingest.tagged_works(chains)
    v = F.try_parse_json(F.col("record"))
    return works.select(
        "subject",
        "request_id",
        F.col("position").cast("int").alias("position"),
        vget(v, "$.key", "string").alias("olid"),
        vget(v, "$.title", "string").alias("title"),
    )


def record_path_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Trending records after descending the 'item' path."""
    return records.record_path_extract(_single_page_records(spark, folder, "/search/trending"), "item")


# --- cleaning ------------------------------------------------------------


def standardize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Clean column name of every top-level market record key, with collisions flagged."""
    keys = market_records(spark, folder).select(F.explode(F.json_object_keys("record")).alias("source_name"))
    return cleaning.name_report(keys)


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Store the snapshots without columns over 95 % null; null share of every column and whether it is kept."""
    wh = scratch_warehouse(spark, "sparse")
    wh.create_namespace("staging")
    cleaned, report = cleaning.drop_sparse_columns(_read(spark, folder, "market_snapshots"), 0.95)
    loading.bulk_load(cleaned, wh.name("staging", "market_snapshots"), "replace")
    return report


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots with numeric nulls as 0 and string nulls as empty text."""
    return cleaning.fill_nulls(_read(spark, folder, "market_snapshots"))


def dedupe_rows(spark: SparkSession, folder: str, removed: Observation | None = None) -> DataFrame:
    """Distinct snapshot contents (load columns aside) with their copy counts.

    ``removed`` reports the number of rows removed, as ``removed``, once the result is written or counted.
    """
    snaps = _read(spark, folder, "market_snapshots").drop("id", "_loaded_at")
    groups = cleaning.duplicate_groups(snaps)
    return groups.observe(removed or Observation(), cleaning.removed_rows())


def infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type and failure count of every top-level market record key."""
    return cleaning.infer_from_text(cleaning.record_values(market_records(spark, folder)))


def stamp_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Coin-list records stamped with one extraction time: when the batch finished landing."""
    resp = _read(spark, folder, "api_responses").where(F.col("endpoint") == "/coins/list")
    recs = responses.read_chains(resp).records
    run_time = resp.select(F.max("landed_at")).scalar()
    v = F.try_parse_json(F.col("record"))
    rows = recs.select(
        vget(v, "$.id", "string").alias("id"),
        vget(v, "$.symbol", "string").alias("symbol"),
        vget(v, "$.name", "string").alias("name"),
    )
    return rows.withColumn("_extracted_at", run_time)


def flatten_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Market records flattened to parent_child columns, in long form."""
    return records.flatten_long(market_records(spark, folder))


def explode_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per author of each staged book."""
    return records.explode_authors(_read(spark, folder, "book_works"))


def author_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per author of the catalogue, with newest name, works, subjects and publication span."""
    return records.author_dimension(_read(spark, folder, "book_works"))


def list_field_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every list field of the listed works, unnested into one long table."""
    return records.list_field_rows(ingest.subject_listings(_read(spark, folder, "api_responses")).records)


def validate_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Schema errors of the staged snapshots against expected and required columns."""
    return cleaning.validate_schema(_read(spark, folder, "market_snapshots"), EXPECTED_COLUMNS, REQUIRED_COLUMNS)


def serialize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Market records with roi as JSON text and last_updated as a timestamp."""
    recs = market_records(spark, folder)
    v = F.try_parse_json(F.col("record"))
    return recs.select(
        "request_id",
        F.col("page_no").cast("int").alias("page_no"),
        F.col("position").cast("int").alias("position"),
        vget(v, "$.id", "string").alias("coin_id"),
        cleaning.roi_text(F.col("record")).alias("roi"),
        iso_timestamp(vget(v, "$.last_updated", "string")).alias("last_updated"),
    )


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch-second update times of global payloads as UTC timestamps."""
    recs = _single_page_records(spark, folder, "/global")
    v = F.try_parse_json(F.col("record"))
    raw_v = vget(v, "$.updated_at", "variant")
    numeric = F.schema_of_variant(raw_v).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    raw = F.when(numeric, vget(v, "$.updated_at", "double"))
    return recs.select("request_id", raw.alias("raw"), epoch_seconds_to_timestamp(raw).alias("updated_at"))


def conform_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """How market record keys map onto the snapshot table's columns."""
    keys = market_records(spark, folder).select(F.explode(F.json_object_keys("record")).alias("source_name"))
    target = _read(spark, folder, "market_snapshots").columns
    return cleaning.conform_report(keys, target)


def books_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Listed works shaped for staging: olid, JSON-encoded lists and cover URL."""
    chains = ingest.subject_listings(_read(spark, folder, "api_responses"))
    return records.books_transform(ingest.tagged_works(chains))


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaner over the market records, one column per top-level key."""
    recs = market_records(spark, folder)
    batch = notebooks.records_as_columns(recs)
    run_time = _read(spark, folder, "api_responses").select(F.max("landed_at")).first()[0]
    return cleaning.clean(batch, run_time)


# --- loading -------------------------------------------------------------


def bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged snapshots to a table and report the rows written."""
    wh = scratch_warehouse(spark, "bulk")
    wh.create_namespaces()
    n = loading.bulk_load(_read(spark, folder, "market_snapshots"), wh.name("staging", "market_snapshots"), "append")
    return spark.createDataFrame([(n,)], "rows_written bigint")


def _seeded_dimension(spark, folder, job: str, prefix: str | None = None) -> Warehouse:
    wh = scratch_warehouse(spark, job, prefix)
    wh.ensure("dim", "dim_coins")
    if wh.table("dim", "dim_coins").isEmpty():
        wh.append(_read(spark, folder, "coin_registry"), "dim", "dim_coins")
    return wh


def upsert(spark: SparkSession, folder: str, merged_rows: Observation | None = None) -> DataFrame:
    """Merge the latest coin-list extraction into the coin registry.

    ``merged_rows`` reports the number of rows in the batch, as ``rows``, once the result is written or counted.
    """
    wh = _seeded_dimension(spark, folder, "upsert")
    listings = _read(spark, folder, "coin_listings")
    batch = listings.where(F.col("_extracted_at") == listings.select(F.max("_extracted_at")).scalar())
    batch = loading.latest_per_key_rows(batch, ["coin_id"], ["id"])
    merged = loading.merge(
        wh.table("dim", "dim_coins"), batch.select("coin_id", "symbol", "name", "_extracted_at"),
        keys=["coin_id"], run_time=_now(), unique=True,
    )
    out = wh.replace(merged, "dim", "dim_coins")
    if merged_rows is not None:
        out = out.observe(merged_rows, F.max(F.lit(batch.count())).alias("rows"))
    return out.select("id", "coin_id", "symbol", "name", "image_url", "_extracted_at")


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Append listed coins missing from the registry, with new ids."""
    wh = _seeded_dimension(spark, folder, "insert")
    src = warehouse.latest_listing(_read(spark, folder, "coin_listings")).select(
        "coin_id", "symbol", "name", "_extracted_at"
    )
    new = loading.insert_if_absent(wh.table("dim", "dim_coins"), src, ["coin_id"])
    new = loading.materialize_rows(new)
    wh.append(new.withColumn("_loaded_at", F.lit(_now()).cast("timestamp")), "dim", "dim_coins")
    return new.select("id", "coin_id", "symbol", "name", "_extracted_at")


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Staged snapshots breaking warehouse rules, written to a quarantine table."""
    wh = scratch_warehouse(spark, "constraints")
    snaps = _read(spark, folder, "market_snapshots")
    known = _read(spark, folder, "coin_registry").select("coin_id").unionByName(
        _read(spark, folder, "coin_listings").select("coin_id")
    )
    bad = warehouse.snapshot_violations(snaps, known, SNAPSHOT_LENGTH_LIMITS)
    wh.append(bad.withColumn("checked_at", F.lit(_now()).cast("timestamp")), "staging", "constraint_violations")
    return wh.table("staging", "constraint_violations").select("id", "rule")


def table_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Create, fill, inspect, truncate (cascading) and drop the warehouse tables."""
    wh = scratch_warehouse(spark, "lifecycle")
    return notebooks.lifecycle_report(
        wh, _read(spark, folder, "market_snapshots"), _read(spark, folder, "coin_listings"), _now()
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every staged table."""
    return loading.table_row_counts({name: _read(spark, folder, name) for name in STAGED_TABLES})


# --- warehouse -----------------------------------------------------------


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension, 2022-01-01 to 2027-12-31."""
    use_utc(spark)
    return warehouse.calendar(spark)


def _dimension(spark, folder) -> DataFrame:
    registry = _read(spark, folder, "coin_registry")
    return warehouse.refresh_coin_dimension(registry, _read(spark, folder, "coin_listings"), _now())


def dim_scd1(spark: SparkSession, folder: str) -> DataFrame:
    """The coin dimension after merging the latest listing of each coin."""
    wh = _seeded_dimension(spark, folder, "dim")
    out = refresh.load_dimension(wh, _read(spark, folder, "coin_listings"), _now())
    return out.select("id", "coin_id", "symbol", "name", "image_url", "_extracted_at")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stable ids, continuing after the registry's largest, for coins listed but not registered."""
    registry = _read(spark, folder, "coin_registry")
    new = _read(spark, folder, "coin_listings").select("coin_id").join(registry.select("coin_id"), "coin_id", "left_anti")
    return loading.assign_ids(new, ["coin_id"], loading.max_id(registry))


def _star(spark, folder, prefix: str | None = None):
    wh = _seeded_dimension(spark, folder, "star", prefix)
    refresh.load_calendar(wh)
    dim = refresh.load_dimension(wh, _read(spark, folder, "coin_listings"), _now())
    fact, quarantine = refresh.load_facts(wh, _read(spark, folder, "market_snapshots"), _now())
    return wh, fact, dim, wh.table("dim", "dim_date"), quarantine


def fact_load(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Daily coin facts loaded from the staged snapshots (rerun-safe)."""
    _, fact, _, _, _ = _star(spark, folder, prefix)
    return fact.select(*warehouse.FACT_COLUMNS)


def _star_inputs(spark, folder):
    """Fact, dimension and calendar computed from the staged tables without writing."""
    use_utc(spark)
    dim = _dimension(spark, folder)
    facts, _ = warehouse.fact_candidates(_read(spark, folder, "market_snapshots"), dim)
    return facts, dim, warehouse.calendar(spark)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with the coin's names and the day's date and weekday."""
    return warehouse.daily_summary(*_star_inputs(spark, folder))


def top_by_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of coins ranked in the top ten, over all dates."""
    return warehouse.top_by_market_cap(*_star_inputs(spark, folder))


def period_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and day: mean price, extremes, volume and snapshot count."""
    return warehouse.period_performance(*_star_inputs(spark, folder), grain="day")


def weekly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and Monday-started week: mean price, extremes, volume and snapshot count."""
    return warehouse.period_performance(*_star_inputs(spark, folder), grain="week")


def daily_warehouse_run(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Stage new responses, refresh dimension and facts, and return the facts with names.

    With the ``prefix`` of an earlier run, only what has landed since is taken up.
    """
    wh = _seeded_dimension(spark, folder, "daily", prefix)
    return daily.daily_run(wh, _read(spark, folder, "api_responses"), _now())


def star_schema_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild calendar, coin dimension and daily fact; row count of each table written."""
    wh = _seeded_dimension(spark, folder, "refresh")
    return refresh.refresh_star_schema(
        wh, _read(spark, folder, "market_snapshots"), _read(spark, folder, "coin_listings"), _now()
    )


def coin_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return, volatility and deepest fall of every coin's daily closes."""
    facts, _, _ = _star_inputs(spark, folder)
    return market.coin_risk(facts)


def trending_price_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Price change in the week after each trending appearance, next to the market's."""
    return market.trending_price_effect(
        *(_read(spark, folder, name) for name in ("trending_snapshots", "market_snapshots", "global_snapshots"))
    )


# --- views ---------------------------------------------------------------


def book_work_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The latest listing of every work under each subject."""
    return records.latest_listings(_read(spark, folder, "book_works"))


def books_by_subject(spark, folder):
    """Books, earliest and latest publication year per subject."""
    return views.books_by_subject(_read(spark, folder, "book_works"))


def trending(spark, folder):
    """Trending history, highest score first."""
    return views.trending(_read(spark, folder, "trending_snapshots"))


def trending_by_rank(spark, folder):
    """Trending history by market-cap rank, null ranks last."""
    return views.trending_by_rank(_read(spark, folder, "trending_snapshots"))


def global_latest(spark, folder):
    """The most recently extracted global snapshot."""
    return views.global_latest(_read(spark, folder, "global_snapshots"))


def latest_jobs(spark, folder):
    """Latest run of each job."""
    return views.latest_jobs(_read(spark, folder, "job_runs"))


def recent_jobs(spark, folder):
    """The twenty most recently started latest runs."""
    return views.recent_jobs(_read(spark, folder, "job_runs"))


def load_summary(spark, folder):
    """Finished runs, outcomes and record sums per source."""
    return views.load_summary(_read(spark, folder, "job_runs"))


def loader_health(spark: SparkSession, folder: str) -> DataFrame:
    """Failures in a row, failures since the last success and abandoned runs of each loader job."""
    return joblog.loader_health(_read(spark, folder, "job_runs"))


def job_log(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the loader runs as start and finish events and read back the job table."""
    wh = scratch_warehouse(spark, "jobs")
    wh.ensure(JOB_NS, JOB_TABLE)
    wh.append(replay_events(_read(spark, folder, "job_runs")), JOB_NS, JOB_TABLE)
    return job_table(wh.table(JOB_NS, JOB_TABLE))


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse, publish the reporting views over it by their own names, and count their rows."""
    wh, *_ = _star(spark, folder)
    wh.create_namespace("staging")
    for name in ("book_works", "trending_snapshots", "global_snapshots"):
        loading.bulk_load(_read(spark, folder, name), wh.name("staging", name), "replace")
    wh.ensure(JOB_NS, JOB_TABLE)
    wh.append(replay_events(_read(spark, folder, "job_runs")), JOB_NS, JOB_TABLE)
    public = Warehouse(spark)
    published.publish_views(wh, public)
    return published.view_row_counts(public)


# --- profiling -----------------------------------------------------------


def latest_per_key(spark, folder):
    """Newest snapshot of each coin (a missing quote time counts as newest)."""
    return _latest(spark, folder)


def column_profile(spark, folder):
    """Type and non-null count of every staged book column."""
    return profiling.column_profile(_read(spark, folder, "book_works"))


def describe(spark, folder):
    """Summary statistics of the numeric columns of the latest snapshots."""
    return profiling.describe(_latest(spark, folder))


def top_ranked_coins(spark, folder):
    """Ten best-ranked coins of the latest snapshots."""
    return profiling.top_ranked_coins(_latest(spark, folder))


def top_volume_coins(spark, folder):
    """Ten highest-volume coins of the latest snapshots."""
    return profiling.top_volume_coins(_latest(spark, folder))


def most_edited_books(spark, folder):
    """Fifteen staged book rows with the most editions."""
    return profiling.most_edited_books(_read(spark, folder, "book_works"))


def histogram(spark, folder):
    """Thirty-bin histograms of price, cap and volume of the latest snapshots."""
    return profiling.histogram(_latest(spark, folder))


def box_stats(spark, folder):
    """Box-plot figures of the 24h change of the latest snapshots."""
    return profiling.box_stats(_latest(spark, folder))


def price_direction(spark, folder):
    """Gain or loss label of the ten best-ranked coins."""
    return profiling.price_direction(profiling.top_ranked_coins(_latest(spark, folder)))


def ath_distance(spark, folder):
    """All-time-high figures of the ten best-ranked coins."""
    return profiling.ath_distance(profiling.top_ranked_coins(_latest(spark, folder)))


def correlation_matrix(spark, folder):
    """Pairwise Pearson correlations over the latest snapshots."""
    return profiling.correlation_matrix(_latest(spark, folder))


def subject_counts(spark, folder):
    """Frequency of each subject among staged books."""
    return profiling.value_counts(_read(spark, folder, "book_works"), "subject")


def key_cardinality(spark, folder):
    """Rows against distinct coin ids of the staged coin list."""
    return profiling.key_cardinality(_read(spark, folder, "coin_listings"))


def length_distribution(spark, folder):
    """Frequency of symbol lengths in the staged coin list."""
    return profiling.length_distribution(_read(spark, folder, "coin_listings"))


def global_metrics(spark, folder):
    """Headline figures of every global payload."""
    return profiling.global_metrics(_single_page_records(spark, folder, "/global"))


def decade_counts(spark, folder):
    """Staged books per decade of first publication."""
    return profiling.decade_counts(_read(spark, folder, "book_works"))


def year_stats(spark, folder):
    """Earliest, latest and mean first-publication year."""
    return profiling.year_stats(_read(spark, folder, "book_works"))


def primary_author(spark, folder):
    """First author's name of each staged book."""
    return profiling.primary_author(_read(spark, folder, "book_works"))


def top_authors(spark, folder):
    """Fifteen most frequent primary authors."""
    return profiling.top_authors(_read(spark, folder, "book_works"))


def flag_shares(spark, folder):
    """Counts and shares of the public-scan and full-text flags."""
    return profiling.flag_shares(_read(spark, folder, "book_works"))


def catalog_summary(spark, folder):
    """One-line catalogue summary."""
    return profiling.catalog_summary(_read(spark, folder, "book_works"))


def price_quantiles_approx(spark, folder):
    """Approximate price quantiles per coin."""
    return profiling.price_quantiles_approx(_read(spark, folder, "market_snapshots"))


def distinct_coins_approx(spark, folder):
    """Approximate distinct coins per UTC extraction day."""
    return profiling.distinct_coins_approx(_read(spark, folder, "market_snapshots"))


# --- loaders and workloads -----------------------------------------------


def _ingest(spark, folder, loader, job, prefix=None):
    wh = scratch_warehouse(spark, job, prefix)
    return loader(wh, _read(spark, folder, "api_responses"), _now()).rows


def markets_ingest(spark, folder, prefix=None):
    """Load recorded market pages into the staged snapshot table."""
    return _ingest(spark, folder, ingest.markets_ingest, "markets", prefix)


def coin_list_ingest(spark, folder):
    """Upsert recorded coin lists into the staged list."""
    return _ingest(spark, folder, ingest.coin_list_ingest, "coinlist")


def global_ingest(spark, folder):
    """Load recorded global payloads into the staged global table."""
    return _ingest(spark, folder, ingest.global_ingest, "global")


def trending_ingest(spark, folder):
    """Load recorded trending pages into the staged trending table."""
    return _ingest(spark, folder, ingest.trending_ingest, "trending")


def books_ingest(spark, folder):
    """Load recorded subject listings into the staged books table."""
    return _ingest(spark, folder, ingest.books_ingest, "books")


def market_notebook(spark, folder):
    """The market exploration workload, one long result of its tables."""
    return notebooks.market_notebook({n: _read(spark, folder, n) for n in STAGED_TABLES})


def books_notebook(spark, folder):
    """The book-catalogue exploration workload, one long result of its tables."""
    return notebooks.books_notebook(_read(spark, folder, "book_works"))


def markets_stream_ingest(spark, folder, prefix=None):
    """Stream the recorded market pages into staged snapshots, catching up and stopping.

    With the ``prefix`` of an earlier run, go on from that run's progress.
    """
    from strata.session import checkpoint_dir
    from strata.streaming.markets import MarketStream

    use_utc(spark)
    wh = scratch_warehouse(spark, "stream", prefix)
    stream = MarketStream(wh)
    checkpoint = f"{checkpoint_dir(spark).rstrip('/')}/{wh.prefix}market_stream"
    stream.run(spark, f"{folder.rstrip('/')}/api_responses.parquet*", checkpoint)
    return stream.staged()


def markets_clean_load(spark, folder):
    """The generic extract, clean and load flow over the market records (all paging modes)."""
    from strata.plans.generic import MARKETS_CLEAN_LOAD, extract_clean_load

    wh = scratch_warehouse(spark, "cleanload")
    resp = _read(spark, folder, "api_responses")
    return extract_clean_load(wh, resp, MARKETS_CLEAN_LOAD, _now()).rows


def trending_history(spark, folder):
    """Per trending coin: appearances, best and mean score, first and last seen."""
    return views.trending_history(_read(spark, folder, "trending_snapshots"))


def coin_renames(spark, folder):
    """Symbol or name changes of coins between consecutive coin-list extractions."""
    return views.coin_renames(_read(spark, folder, "coin_listings"))
