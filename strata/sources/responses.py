"""Read recorded REST responses as request chains.

A *response* row is one HTTP attempt at one page of one request chain
(``request_id``).  Reading a chain means:

1. per ``(request_id, page_no)`` keep the status-200 attempt with the highest
   attempt number; a page without one ends its chain;
2. decide, per chain and paging mode, which pages are read (the stop rules
   below), using only small per-page metadata;
3. explode the records of the read pages, as canonical JSON text.

Paging modes and their stop rules:

``none``    only page 1 counts; the body is unwrapped by a results key.
``page``    pages 1, 2, ... until the first page with no records.
``offset``  stop after an empty page, after the page whose running record
            count reaches the body's ``total``, or after page 1 when its body
            is a bare array.  A short page before the total does not stop.
``cursor``  stop after an empty page or a page whose ``next_cursor`` is
            missing, null or empty (that page's records still count).
``link``    continue while the page's ``Link`` header has a ``rel="next"``
            URL on the same scheme and host as page 1's; empty pages do not
            stop.

Scale notes: bodies are parsed map-side into a few numbers per response, and
the stop rules run on those numbers only.  Pages are summed up in blocks of
``PAGE_BLOCK`` page numbers and the blocks in order per chain, so a chain
holding a large share of all pages never lands in one task.  The outcome is
one row per chain (its last page) and the few pages that were fetched twice or
are not JSON; bodies are filtered by these two small tables and not shuffled
while either fits a broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.json import page_records, strict_variant, vget
from strata.session import materialize

KNOWN_MODES = ("none", "offset", "cursor", "link", "page")

# Results key of single-request endpoints: global figures sit under 'data',
# trending coins under 'coins', subject listings under 'works'.
SINGLE_PAGE_RESULTS_KEYS = {"/global": "data", "/search/trending": "coins"}
SUBJECT_LISTING_PATTERN = r"^/subjects/[^/]+\.json$"
DEFAULT_RESULTS_KEY = "results"


class ChainRead(NamedTuple):
    """Result of reading request chains."""

    records: DataFrame
    pages: DataFrame
    quarantine: DataFrame


PAGE_BLOCK = 4096


def results_key_for(endpoint: Column, overrides: dict | None = None) -> Column:
    """Results key of a single-request endpoint (per-endpoint overrides first)."""
    expr = None
    for ep, key in {**SINGLE_PAGE_RESULTS_KEYS, **(overrides or {})}.items():
        expr = F.when(endpoint == ep, F.lit(key)) if expr is None else expr.when(endpoint == ep, F.lit(key))
    subjects = (overrides or {}).get("/subjects", "works")
    expr = expr.when(endpoint.rlike(SUBJECT_LISTING_PATTERN), F.lit(subjects))
    return expr.otherwise(F.lit(DEFAULT_RESULTS_KEY))


def check_modes(responses: DataFrame, modes=KNOWN_MODES) -> None:
    """Fail, naming them, when responses carry paging modes outside ``modes``.

    Runs before any output is produced, so no partial result is written.
    """
    unknown = (
        responses.select("pagination")
        .where(~F.col("pagination").isin(list(modes)) | F.col("pagination").isNull())
        .distinct()
        .collect()
    )
    if unknown:
        names = sorted(str(r[0]) for r in unknown)
        raise ValueError(f"unknown pagination mode(s): {', '.join(names)}")


def _link_origin(headers: Column) -> Column:
    """Lower-cased ``scheme://host`` of the ``rel="next"`` URL of a Link header."""
    hmap = F.from_json(headers, "map<string,string>")
    link = F.try_element_at(F.map_values(F.map_filter(hmap, lambda k, v: F.lower(k) == "link")), F.lit(1))
    url = F.regexp_extract(link, r'<([^>]*)>\s*;[^,]*rel\s*=\s*"?next"?', 1)
    origin = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+)", 1))
    return F.when(origin != "", origin)


def _by_endpoint(keys: dict | None, default: str, value) -> Column:
    """``value(key)`` for the key that ``keys`` gives a row's endpoint, else for ``default``."""
    found = value(default)
    for endpoint, key in (keys or {}).items():
        found = F.when(F.col("endpoint") == endpoint, value(key)).otherwise(found)
    return found


def _page_facts(responses: DataFrame, results_keys: dict | None, cursor_keys: dict | None) -> DataFrame:
    """Per ``(request_id, page_no)``, the facts of its last successful attempt and the number of attempts."""
    v, mode = F.col("_v"), F.col("pagination")
    array = vget(v, "$", "array<variant>")
    named = _by_endpoint(results_keys, DEFAULT_RESULTS_KEY, lambda key: vget(v, f"$['{key}']", "array<variant>"))
    records = F.coalesce(array, named, F.when(mode == "link", vget(v, "$.data", "array<variant>")))
    facts = responses.withColumn("_v", strict_variant(F.col("body"))).select(
        "request_id",
        "page_no",
        F.struct(
            "attempt",
            "response_id",
            "pagination",
            v.isNotNull().alias("valid"),
            F.when(records.isNull(), 0).otherwise(F.size(records)).alias("n_records"),
            array.isNotNull().alias("is_array"),
            _by_endpoint(cursor_keys, "next_cursor", lambda key: vget(v, f"$['{key}']", "string")).alias("next_cursor"),
            vget(v, "$.total", "double").alias("total"),
            _link_origin(F.col("headers")).alias("link_origin"),
        ).alias("fact"),
    )
    last = F.max_by("fact", F.struct("fact.attempt", "fact.response_id"))
    pages = facts.groupBy("request_id", "page_no").agg(last.alias("fact"), F.count(F.lit(1)).alias("attempts"))
    return pages.select("request_id", "page_no", "attempts", "fact.*")


def _stop_rule():
    """True on the page after which a chain stops, by its paging mode.

    Needs ``n_records``, ``total``, ``is_array``, ``next_cursor``,
    ``link_origin``, the running record count ``_running`` and page 1's
    link origin ``_origin1``.
    """
    mode = F.col("pagination")
    empty = F.col("n_records") == 0
    return (
        F.when(mode == "none", F.lit(True))
        .when(mode == "page", empty)
        .when(
            mode == "offset",
            empty
            | (F.col("total").isNotNull() & (F.col("_running") >= F.col("total")))
            | ((F.col("page_no") == 1) & F.col("is_array")),
        )
        .when(mode == "cursor", empty | F.coalesce(F.col("next_cursor"), F.lit("")).__eq__(""))
        .when(
            mode == "link",
            F.col("link_origin").isNull()
            | F.col("_origin1").isNull()
            | (F.col("link_origin") != F.col("_origin1")),
        )
        .otherwise(F.lit(True))
    )


def _last_pages(facts: DataFrame) -> DataFrame:
    """Per chain, ``last_page``: the last page it reads; null when it reads all.

    A chain ends at the first page whose stop rule holds or before the first
    missing page, whichever comes first.
    """
    pages = facts.withColumn("block", F.floor(F.col("page_no") / PAGE_BLOCK))
    blocks = pages.groupBy("request_id", "block").agg(
        F.sum("n_records").alias("records"),
        F.count(F.lit(1)).alias("pages"),
        F.max(F.when(F.col("page_no") == 1, F.col("link_origin"))).alias("origin"),
    )
    chain = Window.partitionBy("request_id")
    earlier = chain.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(
        "request_id",
        "block",
        F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("_records_before"),
        F.coalesce(F.sum("pages").over(earlier), F.lit(0)).alias("_pages_before"),
        F.max("origin").over(chain).alias("_origin1"),
    )
    inside = Window.partitionBy("request_id", "block").orderBy("page_no")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        pages.withColumn("_records", F.sum("n_records").over(upto))
        .withColumn("_place", F.row_number().over(inside))
        .join(before, ["request_id", "block"])
        .withColumn("_running", F.col("_records_before") + F.col("_records"))
    )
    missing = F.col("page_no") != F.col("_pages_before") + F.col("_place")
    end = F.when(missing, F.col("page_no") - 1).when(_stop_rule(), F.col("page_no"))
    return placed.groupBy("request_id").agg(F.min(end).alias("last_page"))


def read_chains(
    responses: DataFrame,
    results_keys: dict | None = None,
    check: bool = True,
    cursor_keys: dict | None = None,
    lists_only: bool = False,
) -> ChainRead:
    """Read every request chain in ``responses`` under its own paging mode.

    ``results_keys`` and ``cursor_keys`` name, per endpoint, the body's key of
    the records and of the next cursor where these are not the usual ones.
    A single-page body without its key is one record itself, unless
    ``lists_only`` asks for elements of arrays alone.

    Returns the records (``request_id, pagination, page_no, position,
    record`` plus ``endpoint, source_api, response_id, fetched_at``), the read
    pages, and the quarantine of read pages whose body is not valid JSON.
    Raises ``ValueError`` naming any paging mode outside the five known ones.
    """
    if check:
        check_modes(responses)
    ok = responses.where("status_code = 200 AND request_id IS NOT NULL AND page_no >= 1")
    # Three readers share the facts: stored, the bodies are parsed for them once.
    facts = materialize(_page_facts(ok, results_keys, cursor_keys))
    special = facts.where("attempts > 1 OR NOT valid").select(
        "request_id", "page_no", F.col("response_id").alias("_kept"), F.col("valid").alias("_valid")
    )
    read_pages = (
        ok.join(_last_pages(facts), "request_id")
        .where("last_page IS NULL OR page_no <= last_page")
        .join(special, ["request_id", "page_no"], "left")
        .where("_kept IS NULL OR _kept = response_id")
        .withColumn("valid", F.coalesce("_valid", F.lit(True)))
        .drop("last_page", "_kept", "_valid")
    )
    paged_key = _by_endpoint(results_keys, DEFAULT_RESULTS_KEY, F.lit)
    key = F.when(F.col("pagination") == "none", results_key_for(F.col("endpoint"), results_keys)).otherwise(paged_key)
    # Paged modes take elements of arrays only.
    unwrap = F.lit("page") if lists_only else F.col("pagination")
    recs = read_pages.where("valid").select(
        "request_id",
        "pagination",
        "page_no",
        "endpoint",
        "source_api",
        "response_id",
        "fetched_at",
        F.posexplode(page_records(F.col("body"), unwrap, key)).alias("position", "record"),
    )
    quarantine = read_pages.where(~F.col("valid")).select(
        "response_id",
        "request_id",
        "page_no",
        "source_api",
        "endpoint",
        "pagination",
        F.lit("invalid_json").alias("reason"),
        F.col("body").alias("raw_payload"),
        "fetched_at",
    )
    return ChainRead(recs, read_pages.drop("body"), quarantine)


def read_mode(responses: DataFrame, mode: str, results_keys: dict | None = None) -> ChainRead:
    """Read only the chains of one paging mode."""
    if mode not in KNOWN_MODES:
        raise ValueError(f"unknown pagination mode(s): {mode}")
    return read_chains(responses.where(F.col("pagination") == mode), results_keys, check=False)


def records_columns(records: DataFrame, with_mode: bool = False) -> DataFrame:
    """The public record columns of a chain read."""
    cols = ["request_id"] + (["pagination"] if with_mode else []) + ["page_no", "position", "record"]
    return records.select(
        *[F.col(c).cast("int") if c in ("page_no", "position") else F.col(c) for c in cols]
    )
