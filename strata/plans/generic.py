"""Generic extract, clean and load of one endpoint's records.

The parameterised loader behind the per-endpoint presets: read the
endpoint's chains, optionally descend a record path, flatten nested fields
to ``parent_child`` columns, run the whole cleaner, turn plausible
epoch-second columns whose target is a timestamp into timestamps, encode
remaining nested values as JSON text, conform to the target table (``id``
renamed to ``coin_id``, unknown columns reported and dropped) and append,
or upsert when conflict columns are given, all inside a job-log run.

Flattening is distributed: leaves are produced per record, their distinct
names profiled (a small aggregate), and the wide table built with one
``pivot`` keyed by the record position.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from strata.operators import cleaning, records
from strata.operators.joblog import JobLog
from strata.operators.loading import Warehouse, merge
from strata.plans.ingest import IngestResult
from strata.plans.notebooks import records_as_columns
from strata.sources.responses import read_chains

ROW_KEY = ("request_id", "page_no", "position")


@dataclass
class LoadSpec:
    """What to load and where."""

    endpoint: str
    namespace: str
    table: str
    job_name: str
    source_api: str
    record_path: str | None = None
    flatten: bool = True
    conflict_columns: tuple[str, ...] = ()
    conflict_order: tuple[str, ...] = ()
    fill_exclude: tuple[str, ...] = ()
    rename: dict = field(default_factory=lambda: {"id": "coin_id"})


def flattened_columns(recs: DataFrame, keys=ROW_KEY) -> DataFrame:
    """One row per record, one column per flattened leaf: numbers typed, all else text (strings unquoted)."""
    long = records.flatten_long(recs, keys)
    types = cleaning.json_column_types(long)
    names = sorted(types)
    wide = long.groupBy(*keys).pivot("column_name", names).agg(F.first("value"))
    return wide.select(
        *[
            F.try_variant_get(F.try_parse_json(F.col(f"`{n}`")), "$", types[n]).alias(n)
            for n in names
        ]
    )


def extract_clean_load(wh: Warehouse, responses: DataFrame, spec: LoadSpec, run_time) -> IngestResult:
    """Load one endpoint's records into ``spec.namespace.spec.table`` (see module doc)."""
    name = wh.ensure(spec.namespace, spec.table)
    target_schema = wh.spark.table(name).schema
    out: dict = {}

    def body():
        chains = read_chains(responses.where(F.col("endpoint") == spec.endpoint))
        recs = chains.records
        if spec.record_path:
            recs = records.record_path_extract(recs, spec.record_path, ROW_KEY)
        keys = (*ROW_KEY, "sub_position") if spec.record_path else ROW_KEY
        batch = flattened_columns(recs, keys) if spec.flatten else records_as_columns(recs)
        extracted = batch.count()
        cleaned = cleaning.clean(batch, run_time, fill_exclude=spec.fill_exclude)
        for f in target_schema.fields:
            if isinstance(f.dataType, TimestampType) and f.name in cleaned.columns:
                if dict(cleaned.dtypes)[f.name] in ("bigint", "double"):
                    cleaned = cleaning.epoch_column(cleaned, f.name)
        cleaned = cleaning.serialize_nested(cleaned)
        report = cleaning.conform_report(
            wh.spark.createDataFrame([(c,) for c in cleaned.columns], "source_name string"),
            [f.name for f in target_schema.fields],
            spec.rename,
        )
        out["report"] = report
        rows = cleaning.conform(cleaned, target_schema, spec.rename)
        if spec.conflict_columns:
            merged = merge(
                wh.table(spec.namespace, spec.table), rows, list(spec.conflict_columns),
                id_col=None, loaded_col="_loaded_at", run_time=run_time,
                order_by=list(spec.conflict_order) or None,
            )
            wh.replace(merged, spec.namespace, spec.table)
        else:
            wh.append(rows.withColumn("_loaded_at", F.lit(run_time).cast("timestamp")), spec.namespace, spec.table)
        return extracted, rows.count()

    run_id, extracted, loaded = JobLog(wh).run(spec.job_name, body, spec.source_api, spec.endpoint)
    result = IngestResult(wh.table(spec.namespace, spec.table), extracted, loaded, run_id)
    result.report = out.get("report")
    return result


MARKETS_CLEAN_LOAD = LoadSpec(
    endpoint="/coins/markets",
    namespace="staging",
    table="coingecko_coins",
    job_name="markets_clean_load",
    source_api="market_api",
    fill_exclude=("market_cap_rank",),
)
