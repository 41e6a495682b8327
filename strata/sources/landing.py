"""Raw landing of responses and request statistics.

Landing keeps every successful response unchanged with its source,
endpoint and times, so later steps never fetch again.  It is an
append keyed by ``response_id``: a rerun lands nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.loading import Warehouse

NAMESPACE, TABLE = "staging", "api_raw_data"


def landing_rows(responses: DataFrame) -> DataFrame:
    """Successful responses in the landing table's shape (bodies byte for byte)."""
    return responses.where(F.col("status_code") == 200).select(
        "response_id",
        "source_api",
        "endpoint",
        "request_id",
        "page_no",
        F.col("body").alias("raw_payload"),
        F.col("fetched_at").alias("extracted_at"),
        F.col("landed_at").alias("loaded_at"),
    )


def land_responses(wh: Warehouse, responses: DataFrame) -> None:
    """Append successful responses not landed yet."""
    wh.ensure(NAMESPACE, TABLE)
    held = wh.table(NAMESPACE, TABLE).select("response_id")
    wh.append(landing_rows(responses).join(held, "response_id", "left_anti"), NAMESPACE, TABLE)


def landed(wh: Warehouse) -> DataFrame:
    return wh.table(NAMESPACE, TABLE)


def ingest_stats(responses: DataFrame, records: DataFrame) -> DataFrame:
    """Per (source_api, endpoint): requests made (every attempt) and records read.

    Both sides are aggregated before they meet, so the join is between
    two small per-endpoint tables.
    """
    requests = responses.groupBy("source_api", "endpoint").agg(F.count(F.lit(1)).alias("requests"))
    per_chain = records.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    chain_endpoint = responses.select("request_id", "source_api", "endpoint").distinct()
    recs = (
        per_chain.join(chain_endpoint, "request_id")
        .groupBy("source_api", "endpoint")
        .agg(F.sum("n").alias("records"))
    )
    keys = [requests["source_api"].eqNullSafe(recs["source_api"]), requests["endpoint"].eqNullSafe(recs["endpoint"])]
    return requests.join(recs, keys, "left").select(
        requests["source_api"], requests["endpoint"], "requests", F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )


# Reference SQL (DuckDB) over the staged tables registered as views.
RAW_LANDING_SQL = """
SELECT response_id, source_api, endpoint, request_id, page_no, body AS raw_payload,
       fetched_at AS extracted_at, landed_at AS loaded_at
FROM api_responses WHERE status_code = 200
"""
