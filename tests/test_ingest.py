"""Loaders and record jobs against brute-force Python readings of the responses."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from strata import jobs

import brute

MARKET_TYPES = {
    "current_price": (18, 8), "high_24h": (18, 8), "low_24h": (18, 8), "price_change_24h": (18, 8),
    "price_change_percentage_24h": (10, 4), "circulating_supply": (18, 2), "ath": (18, 8),
}
INTS = {"market_cap": 2**63, "total_volume": 2**63, "market_cap_rank": 2**31}


def as_decimal(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(str(v).strip()) if isinstance(v, str) else Decimal(repr(v) if isinstance(v, float) else v)
    except InvalidOperation:
        return None
    return d if d.is_finite() else None


def fit(v, p, s):
    """(value, too_large) of a decimal(p, s) column."""
    d = as_decimal(v)
    if d is None:
        return None, False
    q = d.quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    return (None, True) if abs(q) >= Decimal(10) ** (p - s) else (q, False)


def iso(v):
    if not isinstance(v, str) or not re.match(r"^\s*\d{4}-\d{2}-\d{2}", v):
        return None
    return dt.datetime.fromisoformat(v.strip().replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


def chain_starts(folder):
    starts = {}
    for r in brute.load_responses(folder):
        t = r["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        starts[r["request_id"]] = min(starts.get(r["request_id"], t), t)
    return starts


def expected_markets(folder, with_text=False):
    rows = brute.load_responses(folder)
    pages = brute.best_pages(rows)
    starts = chain_starts(folder)
    out = []
    for rid in {r["request_id"] for r in rows}:
        first = pages.get((rid, 1))
        if not first or first["endpoint"] != "/coins/markets" or first["pagination"] != "page":
            continue
        recs, _ = brute.read_chain(pages, rid)
        for text in sorted({t for _, _, t in recs}):
            d = json.loads(text)
            row = {"request_id": rid, "coin_id": d.get("id"), "symbol": d.get("symbol"), "name": d.get("name")}
            bad = False
            for k, (p, s) in MARKET_TYPES.items():
                row[k], big = fit(d.get(k), p, s)
                bad |= big
            for k, limit in INTS.items():
                v = as_decimal(d.get(k))
                row[k] = int(v) if v is not None and abs(v) < limit else None
                bad |= v is not None and abs(v) >= limit
            row["ath_date"] = iso(d.get("ath_date"))
            row["last_updated"] = iso(d.get("last_updated"))
            row["roi"] = brute.canon(d["roi"]) if d.get("roi") is not None else None
            row["_extracted_at"] = starts[rid]
            if not bad:
                out.append((row, text) if with_text else row)
    return out


def normal(rows, cols):
    return sorted(
        (tuple(str(r[c]) if r[c] is not None else None for c in cols) for r in rows),
        key=lambda t: tuple((x is None, x or "") for x in t),
    )


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_markets_ingest_matches_brute_force(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = jobs.markets_ingest(spark, folder)
    cols = got.columns
    want = expected_markets(folder)
    got_rows = [r.asDict() for r in got.collect()]
    for r in got_rows:
        for k, (p, s) in MARKET_TYPES.items():
            if r[k] is not None:
                r[k] = r[k].quantize(Decimal(1).scaleb(-s))
    assert normal(got_rows, cols) == normal(want, cols)


def expected_single(folder, endpoint_pred):
    return brute.read_all(folder, endpoint=endpoint_pred)


def test_trending_ingest_matches_brute_force(spark, sf001):
    got = {(r["request_id"], r["position"]): r for r in jobs.trending_ingest(spark, sf001).collect()}
    recs = expected_single(sf001, lambda e: e == "/search/trending")
    assert set(got) == {(rid, pos) for rid, _, pos in recs}
    for (rid, _, pos), text in recs.items():
        d = json.loads(text)
        item = d["item"] if isinstance(d, dict) and isinstance(d.get("item"), dict) else d
        row = got[(rid, pos)]
        assert row["coin_id"] == item.get("id")
        assert row["name"] == item.get("name")
        assert row["score"] == item.get("score")
        assert row["market_cap_rank"] == item.get("market_cap_rank")
        want_price = fit(item.get("price_btc"), 18, 8)[0]
        assert (row["price_btc"] is None and want_price is None) or row["price_btc"] == want_price
        assert row["data"] == (brute.canon(item["data"]) if item.get("data") is not None else None)


def test_global_ingest_and_metrics_match_brute_force(spark, sf001):
    recs = expected_single(sf001, lambda e: e == "/global")
    ingest = {r["request_id"]: r for r in jobs.global_ingest(spark, sf001).collect()}
    metrics = {r["request_id"]: r for r in jobs.global_metrics(spark, sf001).collect()}
    assert set(ingest) == {rid for rid, _, _ in recs} == set(metrics)
    for (rid, _, _), text in recs.items():
        d = json.loads(text)

        def obj(k):
            v = d.get(k)
            if isinstance(v, str):
                try:
                    v = json.loads(v)
                except ValueError:
                    return {}
            return v if isinstance(v, dict) else {}

        assert ingest[rid]["total_market_cap_usd"] == fit(obj("total_market_cap").get("usd"), 18, 2)[0]
        assert ingest[rid]["bitcoin_dominance_pct"] == fit(obj("market_cap_percentage").get("btc"), 8, 4)[0]
        assert ingest[rid]["ethereum_dominance_pct"] == fit(obj("market_cap_percentage").get("eth"), 8, 4)[0]
        assert metrics[rid]["market_cap_btc"] == pytest.approx(float(obj("total_market_cap").get("btc", 0) or 0))
        assert metrics[rid]["eth_dominance"] == pytest.approx(float(obj("market_cap_percentage").get("eth", 0) or 0))
        ts = dt.datetime.fromtimestamp(int(d["updated_at"]), dt.timezone.utc).replace(tzinfo=None)
        assert ingest[rid]["updated_at"] == ts == metrics[rid]["updated_at"]


def test_books_ingest_and_fanout_match_brute_force(spark, sf001):
    recs = expected_single(sf001, lambda e: bool(re.match(r"^/subjects/[^/]+\.json$", e)))
    rows = brute.load_responses(sf001)
    endpoint = {r["request_id"]: r["endpoint"] for r in rows}
    books = {(r["request_id"], r["position"]): r for r in jobs.books_ingest(spark, sf001).collect()}
    fan = {(r["request_id"], r["position"]): r for r in jobs.fanout_tagged_union(spark, sf001).collect()}
    assert set(books) == set(fan) == {(rid, pos) for rid, _, pos in recs}
    for (rid, _, pos), text in recs.items():
        d = json.loads(text)
        subject = re.match(r"^/subjects/([^/]+)\.json$", endpoint[rid]).group(1)
        b = books[(rid, pos)]
        assert b["subject"] == fan[(rid, pos)]["subject"] == subject
        assert b["olid"] == d.get("key") == fan[(rid, pos)]["olid"]
        assert b["title"] == d.get("title")
        for k in ("authors", "ia_collection", "availability"):
            assert b[k] == (brute.canon(d[k]) if d.get(k) is not None else None)
        cover = d.get("cover_id")
        want = f"https://covers.openlibrary.org/b/id/{int(cover)}-L.jpg" if cover is not None else None
        assert b["cover_url"] == want


def test_coin_list_ingest_keeps_latest_chain_per_coin(spark, sf001):
    rows = brute.load_responses(sf001)
    pages = brute.best_pages(rows)
    best = {}
    for rid in {r["request_id"] for r in rows}:
        first = pages.get((rid, 1))
        if not first or first["endpoint"] != "/coins/list":
            continue
        fetched = first["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        recs, _ = brute.read_chain(pages, rid)
        for _, pos, text in recs:
            d = json.loads(text)
            if d.get("id") is None:
                continue
            key = (fetched, rid, pos)
            if d["id"] not in best or key > best[d["id"]][0]:
                best[d["id"]] = (key, (d["id"], d.get("symbol"), d.get("name"), fetched))
    got = sorted(tuple(r) for r in jobs.coin_list_ingest(spark, sf001).collect())
    assert got == sorted(v for _, v in best.values())


def test_record_path_extract_descends_item(spark, sf001):
    recs = expected_single(sf001, lambda e: e == "/search/trending")
    got = {(r["request_id"], r["position"], r["sub_position"]): r for r in jobs.record_path_extract(spark, sf001).collect()}
    want = {}
    for (rid, _, pos), text in recs.items():
        d = json.loads(text)
        v = d["item"] if isinstance(d, dict) and "item" in d else d
        items = v if isinstance(v, list) else [v]
        for i, x in enumerate(items):
            want[(rid, pos, i)] = (brute.canon(x), x.get("id") if isinstance(x, dict) else None)
    assert {k: (r["record"], r["coin_id"]) for k, r in got.items()} == want


def unnested(record):
    def fields(value, prefix=""):
        for name, inner in value.items():
            yield from fields(inner, f"{prefix}{name}.") if isinstance(inner, dict) else [(prefix + name, brute.canon(inner))]

    for name, items in record.items():
        if isinstance(items, list):
            if not items:
                yield name, None, None, None
            for i, item in enumerate(items):
                if not isinstance(item, dict):
                    yield name, i, None, brute.canon(item)
                elif not item:
                    yield name, i, None, None
                else:
                    yield from ((name, i, *field) for field in fields(item))


def test_list_fields_are_unnested(spark, sf001):
    works = expected_single(sf001, lambda e: e.startswith("/subjects/"))
    want = [(chain, place, *row) for (chain, _, place), text in works.items() for row in unnested(json.loads(text))]
    got = [tuple(r) for r in jobs.list_field_rows(spark, sf001).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_lists_with_odd_elements():
    from strata.functions.json import unnest_lists_py

    text = '{"a":[],"b":[{},1.00,null,"x",[2]],"c":[{"d":{"e":null,"f":[{}]},"G":"ä"}],"h":{"i":[1]},"j":7}'
    assert unnest_lists_py(text) == [
        ("a", None, None, None), ("b", 0, None, None), ("b", 1, None, "1.00"), ("b", 2, None, "null"), ("b", 3, None, '"x"'),
        ("b", 4, None, "[2]"), ("c", 0, "d.e", "null"), ("c", 0, "d.f", "[{}]"), ("c", 0, "G", '"ä"'),
    ]
    assert unnest_lists_py("[1]") == [] and unnest_lists_py("{") is None


def test_serialize_and_epoch_jobs(spark, sf001):
    recs = brute.read_all(sf001, endpoint=lambda e: e == "/coins/markets")
    got = {(r["request_id"], r["page_no"], r["position"]): r for r in jobs.serialize_columns(spark, sf001).collect()}
    assert set(got) == set(recs)
    for k, text in recs.items():
        d = json.loads(text)
        assert got[k]["roi"] == (brute.canon(d["roi"]) if d.get("roi") is not None else None)
        assert got[k]["last_updated"] == iso(d.get("last_updated"))
    for r in jobs.epoch_to_timestamp(spark, sf001).collect():
        assert r["updated_at"] is None or 1e9 < r["raw"] < 1e11


def test_ingest_stats_counts_every_attempt(spark, sf001):
    rows = brute.load_responses(sf001)
    recs = brute.read_all(sf001)
    endpoint = {r["request_id"]: (r["source_api"], r["endpoint"]) for r in rows}
    want = {}
    for r in rows:
        key = (r["source_api"], r["endpoint"])
        want.setdefault(key, [0, 0])[0] += 1
    for rid, _, _ in recs:
        want[endpoint[rid]][1] += 1
    got = {(r["source_api"], r["endpoint"]): [r["requests"], r["records"]] for r in jobs.ingest_stats(spark, sf001).collect()}
    assert got == want


def response(number, body, endpoint="/coins/markets", pagination="page", page_no=1, attempt=1):
    """A successful response made up for the tests."""
    at = dt.datetime(2026, 3, 1, 12, number)
    return (number, 7, "market_api", endpoint, pagination, page_no, attempt, "{}", 200, "{}", body, at, at)


def coins(df):
    return sorted(r["coin_id"] for r in df.collect())


def test_named_stream_goes_on_where_it_stopped(spark, sf0001):
    first = jobs.markets_stream_ingest(spark, sf0001, prefix="named_stream_").count()
    assert first == jobs.markets_stream_ingest(spark, sf0001, prefix="named_stream_").count() > 0
