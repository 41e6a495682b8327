"""Warehouse table definitions: columns, keys, partitioning and declared rules.

Thirteen tables in five namespaces (staging, dim, fact, metadata and
analytics for views), plus quarantine tables for rejected input.  Types follow
the warehouse DDL: serial ids are ``bigint``, ``NUMERIC(p,s)`` is
``decimal(p,s)``, JSON documents are JSON text in a ``string`` column and
times are UTC timestamps.
"""

from __future__ import annotations

NAMESPACES = ("staging", "dim", "fact", "metadata", "analytics")

MARKET_COLUMNS_DDL = (
    "coin_id string, symbol string, name string, current_price decimal(18,8), market_cap bigint, "
    "market_cap_rank int, total_volume bigint, high_24h decimal(18,8), low_24h decimal(18,8), "
    "price_change_24h decimal(18,8), price_change_percentage_24h decimal(10,4), "
    "circulating_supply decimal(18,2), ath decimal(18,8), ath_date timestamp, roi string, "
    "last_updated timestamp"
)

GLOBAL_COLUMNS_DDL = (
    "active_cryptocurrencies int, markets int, total_market_cap_usd decimal(18,2), "
    "total_volume_usd decimal(18,2), bitcoin_dominance_pct decimal(8,4), "
    "ethereum_dominance_pct decimal(8,4), market_cap_change_pct_24h decimal(10,4), updated_at timestamp"
)

TRENDING_COLUMNS_DDL = (
    "position int, coin_id string, name string, symbol string, market_cap_rank int, thumb string, "
    "score int, price_btc decimal(18,8), data string"
)

BOOK_COLUMNS_DDL = (
    "position int, subject string, olid string, title string, edition_count int, cover_id int, "
    "first_publish_year int, authors string, ia_collection string, availability string, cover_url string"
)

JOB_COLUMNS_DDL = (
    "id bigint, job_name string, source_api string, endpoint string, status string, "
    "records_extracted bigint, records_loaded bigint, error_message string, started_at timestamp, "
    "finished_at timestamp, duration_seconds decimal(10,2)"
)

AUDIT = "_extracted_at timestamp, _loaded_at timestamp"

# (namespace, table) -> (columns DDL, partition columns)
TABLES = {
    ("staging", "api_raw_data"): (
        "response_id bigint, source_api string, endpoint string, request_id bigint, page_no int, "
        "raw_payload string, extracted_at timestamp, loaded_at timestamp",
        (),
    ),
    ("staging", "coingecko_coins"): (
        f"request_id bigint, page_no int, last_page_no int, last_position int, {MARKET_COLUMNS_DDL}, {AUDIT}, load_date date",
        ("load_date",),
    ),
    ("staging", "coingecko_list"): (f"coin_id string, symbol string, name string, {AUDIT}", ()),
    ("staging", "coingecko_global"): (f"request_id bigint, {GLOBAL_COLUMNS_DDL}, {AUDIT}", ()),
    ("staging", "coingecko_trending"): (f"request_id bigint, {TRENDING_COLUMNS_DDL}, {AUDIT}", ()),
    ("staging", "openlibrary_books"): (f"request_id bigint, {BOOK_COLUMNS_DDL}, {AUDIT}", ()),
    ("dim", "dim_entities"): (
        "id bigint, external_id string, name string, description string, category string, "
        f"status string, created_at timestamp, updated_at timestamp, {AUDIT}",
        (),
    ),
    ("dim", "dim_categories"): (
        f"id bigint, external_id string, name string, parent_category_id bigint, level int, {AUDIT}",
        (),
    ),
    ("dim", "dim_coins"): (
        f"id bigint, coin_id string, symbol string, name string, image_url string, {AUDIT}",
        (),
    ),
    ("dim", "dim_date"): (
        "date_key int, full_date date, year int, quarter int, month int, month_name string, day int, "
        "day_of_week string, is_weekend boolean, is_holiday boolean",
        (),
    ),
    ("fact", "fact_events"): (
        "id bigint, entity_id bigint, event_type string, metric_value decimal(15,4), metric_count int, "
        f"source string, {AUDIT}, date_key int",
        ("date_key",),
    ),
    ("fact", "fact_coin_daily"): (
        "coin_key bigint, coin_id string, _extracted_at timestamp, current_price decimal(18,8), "
        "market_cap bigint, market_cap_rank int, total_volume bigint, high_24h decimal(18,8), "
        "low_24h decimal(18,8), price_change_24h decimal(18,8), price_change_percentage_24h decimal(8,4), "
        "_loaded_at timestamp, date_key int",
        ("date_key",),
    ),
    ("metadata", "etl_jobs"): (f"{JOB_COLUMNS_DDL}, event string, recorded_at timestamp", ()),
}

# Quarantine tables for rejected input.
QUARANTINE_TABLES = {
    ("staging", "quarantine_pages"): (
        "response_id bigint, request_id bigint, page_no int, source_api string, endpoint string, "
        "pagination string, reason string, raw_payload string, fetched_at timestamp, job string",
        (),
    ),
    ("staging", "quarantine_records"): (
        "request_id bigint, page_no int, position int, record string, reason string, job string",
        (),
    ),
    ("fact", "fact_quarantine"): (
        "id bigint, coin_id string, last_updated timestamp, price_change_percentage_24h decimal(10,4), "
        "reason string, _loaded_at timestamp",
        (),
    ),
    ("staging", "constraint_violations"): ("id bigint, rule string, checked_at timestamp", ()),
}

# Declared foreign keys: child (namespace, table, column) -> parent (namespace, table, column).
FOREIGN_KEYS = {
    ("fact", "fact_coin_daily", "coin_key"): ("dim", "dim_coins", "id"),
    ("fact", "fact_coin_daily", "date_key"): ("dim", "dim_date", "date_key"),
    ("fact", "fact_events", "entity_id"): ("dim", "dim_entities", "id"),
    ("fact", "fact_events", "date_key"): ("dim", "dim_date", "date_key"),
    ("dim", "dim_categories", "parent_category_id"): ("dim", "dim_categories", "id"),
}

# Column length limits (characters) of the staged snapshot table.
SNAPSHOT_LENGTH_LIMITS = {"coin_id": 100, "symbol": 20, "name": 255}

# Default calendar range of the date dimension.
CALENDAR_START = "2022-01-01"
CALENDAR_END = "2027-12-31"
