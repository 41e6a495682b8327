"""The daily run against plain Python over the same responses, in one run and in several."""

from __future__ import annotations

import datetime as dt

import brute
from test_ingest import MARKET_TYPES, expected_markets, fit

from strata import jobs

MEASURES = [
    "current_price", "market_cap", "market_cap_rank", "total_volume", "high_24h", "low_24h", "price_change_24h", "price_change_percentage_24h",
]


def listed_coins(folder) -> dict:
    """Symbol and name of every listed coin, by the chain fetched last."""
    chains = brute.best_pages(brute.load_responses(folder))
    best = {}
    for (chain, _, position), text in brute.read_all(folder, endpoint=lambda e: e == "/coins/list").items():
        record = brute.parse(text)[1]
        order = (chains[chain, 1]["fetched_at"], chain, position)
        if record.get("id") is not None and (record["id"] not in best or order > best[record["id"]][0]):
            best[record["id"]] = (order, record.get("symbol"), record.get("name"))
    return {coin: names for coin, (_, *names) in best.items()}


def expected_facts(folder) -> list[tuple]:
    names = {r["coin_id"]: [r["symbol"], r["name"]] for r in brute.table_rows(folder, "coin_registry")} | listed_coins(folder)
    last = {}
    for (chain, page, position), text in brute.read_all(folder, mode="page", endpoint=lambda e: e == "/coins/markets").items():
        last[chain, text] = max(last.get((chain, text), (0, 0)), (page, position))
    facts = {}
    for row, text in expected_markets(folder, with_text=True):
        at, change = row["last_updated"], row["price_change_percentage_24h"]
        if at is None or row["coin_id"] not in names or not dt.datetime(2022, 1, 1) <= at < dt.datetime(2028, 1, 1) or abs(change or 0) >= 10000:
            continue
        key = (row["coin_id"], int(f"{at:%Y%m%d}"), row["_extracted_at"])
        order = (row["request_id"], *last[row["request_id"], text])
        if key not in facts or order > facts[key][0]:
            facts[key] = (order, [row[m] for m in MEASURES])
    return [(key[0], *names[key[0]], *key[1:], *values) for key, (_, values) in facts.items()]


def plain(rows) -> list[tuple]:
    places = {m: MARKET_TYPES[m] for m in MEASURES if m in MARKET_TYPES}
    return sorted(
        (tuple(str(fit(v, *places[m])[0] if m in places and v is not None else v) for m, v in zip(["", "", "", "", "", *MEASURES], row)) for row in rows)
    )


def test_run_matches_plain_reading(spark, sf001):
    found = jobs.daily_warehouse_run(spark, sf001, prefix="daily_whole_").collect()
    assert found and plain(found) == plain(expected_facts(sf001))
    assert plain(jobs.daily_warehouse_run(spark, sf001, prefix="daily_whole_").collect()) == plain(found)
