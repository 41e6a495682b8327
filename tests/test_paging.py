"""Reading recorded request chains: every paging mode, bad pages and odd bodies."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from strata import jobs
from strata.sources.responses import KNOWN_MODES, read_chains, read_mode

import brute

SCHEMA = (
    "response_id bigint, request_id bigint, source_api string, endpoint string, pagination string, "
    "page_no int, attempt int, params string, status_code int, headers string, body string, "
    "fetched_at timestamp, landed_at timestamp"
)
T0 = dt.datetime(2026, 1, 1)


def responses(spark, pages):
    """Build a response table from (request_id, mode, page_no, body[, status, attempt, headers])."""
    rows = []
    for i, p in enumerate(pages):
        rid, mode, page_no, body = p[:4]
        status = p[4] if len(p) > 4 else 200
        attempt = p[5] if len(p) > 5 else 1
        headers = p[6] if len(p) > 6 else "{}"
        rows.append((i + 1, rid, "api", "/items", mode, page_no, attempt, "{}", status, headers, body, T0, T0))
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return [json.loads(r["record"])["id"] for r in df.orderBy("request_id", "page_no", "position").collect()]


def link(url):
    return json.dumps({"Link": f'<{url}>; rel="next"'})


def test_single_page_bare_array(spark):
    body = '[{"id": "north", "venues": [4, 9]}, {"id": "south"}, {"id": null}]'
    assert ids(read_mode(responses(spark, [(31, "none", 1, body)]), "none").records) == ["north", "south", None]


def test_single_page_results_key(spark):
    body = '{"asked": "2026-05-01", "results": [{"id": "east"}, {"id": "west"}], "id": "outer"}'
    assert ids(read_mode(responses(spark, [(32, "none", 1, body)]), "none").records) == ["east", "west"]


def test_single_page_object_without_key_is_one_record(spark):
    df = responses(spark, [(1, "none", 1, '{"id": 7, "x": {"b": 1, "a": 2}}')])
    recs = read_mode(df, "none").records.collect()
    assert [r["record"] for r in recs] == ['{"id":7,"x":{"a":2,"b":1}}']


def test_single_page_empty_array_gives_nothing(spark):
    df = responses(spark, [(1, "none", 1, "[]")])
    assert read_mode(df, "none").records.count() == 0


def test_offset_bare_array_stops_after_first_page(spark):
    df = responses(spark, [(1, "offset", 1, '[{"id": 1}, {"id": 2}]'), (1, "offset", 2, '[{"id": 3}]')])
    assert ids(read_mode(df, "offset").records) == [1, 2]


def test_offset_stops_at_total_and_reads_past_short_page(spark):
    df = responses(
        spark,
        [
            (1, "offset", 1, '{"results": [{"id": 1}], "total": 3}'),
            (1, "offset", 2, '{"results": [{"id": 2}], "total": 3}'),
            (1, "offset", 3, '{"results": [{"id": 3}], "total": 3}'),
            (1, "offset", 4, '{"results": [{"id": 4}], "total": 3}'),
        ],
    )
    assert ids(read_mode(df, "offset").records) == [1, 2, 3]


def test_cursor_follows_until_missing_cursor(spark):
    df = responses(
        spark,
        [
            (8, "cursor", 1, '{"results": [{"id": 70}, {"id": 71}], "next_cursor": "p-71"}'),
            (8, "cursor", 2, '{"results": [{"id": 72}], "next_cursor": "p-72"}'),
            (8, "cursor", 3, '{"results": [{"id": 73}]}'),
            (8, "cursor", 4, '{"results": [{"id": 74}], "next_cursor": "p-74"}'),
        ],
    )
    assert ids(read_mode(df, "cursor").records) == [70, 71, 72, 73]


def test_numbered_pages_stop_at_first_empty_page(spark):
    df = responses(
        spark,
        [
            (1, "page", 1, '[{"id": 1}]'),
            (1, "page", 2, '[{"id": 2}]'),
            (1, "page", 3, "[]"),
            (1, "page", 4, '[{"id": 4}]'),
        ],
    )
    assert ids(read_mode(df, "page").records) == [1, 2]


def test_missing_page_ends_chain_and_retries_use_latest_success(spark):
    df = responses(
        spark,
        [
            (1, "page", 1, '[{"id": 1}]'),
            (1, "page", 2, '{"error": "rate limited"}', 429, 1),
            (1, "page", 2, '[{"id": 2}]', 200, 2),
            (1, "page", 3, "<html>busy</html>", 503, 1),
            (1, "page", 4, '[{"id": 4}]'),
        ],
    )
    assert ids(read_mode(df, "page").records) == [1, 2]


def test_link_reads_past_empty_pages_on_same_host_only(spark):
    same = "https://api.example.test/items?cursor="
    df = responses(
        spark,
        [
            (1, "link", 1, '[{"id": 1}]', 200, 1, link(same + "1")),
            (1, "link", 2, "[]", 200, 1, link(same + "2")),
            (1, "link", 3, '{"data": [{"id": 3}]}', 200, 1, link("https://other.example.test/items?c=3")),
            (1, "link", 4, '[{"id": 4}]', 200, 1, link(same + "4")),
        ],
    )
    assert ids(read_mode(df, "link").records) == [1, 3]


def test_invalid_body_yields_nothing_and_is_quarantined(spark):
    # A truncated body, made up for the test.
    df = responses(spark, [(1, "page", 1, '[{"id": 1}]'), (1, "page", 2, '[{"id": 2}, {"id"'), (1, "page", 3, '[{"id": 3}]')])
    chains = read_mode(df, "page")
    assert ids(chains.records) == [1]
    assert [r["page_no"] for r in chains.quarantine.collect()] == [2]


def test_numbers_and_text_are_kept_as_sent(spark):
    body = '[{"id": 1, "p": 1.9290703777962e-07, "big": 100000000000000000000000, "n": "Tixsølven Ōkai"}]'
    df = responses(spark, [(1, "none", 1, body)])
    rec = read_mode(df, "none").records.first()["record"]
    assert rec == '{"big":100000000000000000000000,"id":1,"n":"Tixsølven Ōkai","p":1.9290703777962e-07}'


def test_unknown_mode_fails_naming_it(spark):
    df = responses(spark, [(1, "page", 1, "[]"), (2, "scroll", 1, "[]")])
    with pytest.raises(ValueError, match="scroll"):
        read_chains(df)


def test_modes_are_the_five_known():
    assert set(KNOWN_MODES) == {"none", "offset", "cursor", "link", "page"}


def _as_dict(df):
    return {(r["request_id"], r["page_no"], r["position"]): r["record"] for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_rest_scan_matches_brute_force(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert _as_dict(jobs.rest_scan(spark, folder)) == brute.read_all(folder)


@pytest.mark.parametrize(
    "job,mode",
    [
        (jobs.rest_single_page, "none"),
        (jobs.rest_offset_pages, "offset"),
        (jobs.rest_cursor_pages, "cursor"),
        (jobs.rest_link_pages, "link"),
        (jobs.rest_numbered_pages, "page"),
    ],
)
def test_each_mode_matches_brute_force(spark, sf001, job, mode):
    assert _as_dict(job(spark, sf001)) == brute.read_all(sf001, mode=mode)


def test_running_count_crosses_prefix_blocks(spark, monkeypatch):
    from strata.sources import responses as r

    monkeypatch.setattr(r, "PAGE_BLOCK", 2)
    pages = [(1, "offset", p, json.dumps({"results": [{"id": p}], "total": 5})) for p in range(1, 8)]
    df = responses(spark, pages)
    assert ids(read_mode(df, "offset").records) == [1, 2, 3, 4, 5]


def test_missing_first_page_reads_nothing(spark):
    df = responses(spark, [(1, "page", 2, '[{"id": 2}]'), (2, "cursor", 1, '{"results":[{"id":9}],"next_cursor":""}')])
    assert ids(read_chains(df).records) == [9]


def test_repeated_keys_keep_the_last_value(spark):
    from strata.session import use_utc

    use_utc(spark)
    df = responses(spark, [(1, "none", 1, '[{"id": 1, "id": 2}]')])
    recs = read_mode(df, "none").records.collect()
    assert [r["record"] for r in recs] == ['{"id":2}']


def test_trailing_text_makes_a_body_invalid(spark):
    # Bodies with text after the JSON value, made up for the test.
    df = responses(spark, [(1, "page", 1, '[{"id": 1}]'), (1, "page", 2, '[{"id": 2}] trailing'), (2, "none", 1, "7 x")])
    chains = read_chains(df)
    assert ids(chains.records.where("request_id = 1")) == [1]
    assert sorted((r["request_id"], r["page_no"]) for r in chains.quarantine.collect()) == [(1, 2), (2, 1)]


def test_pages_in_many_blocks_give_the_same_result(spark, sf001, monkeypatch):
    from strata.sources import responses as r

    resp = spark.read.parquet(f"{sf001}/api_responses.parquet")
    whole = _as_dict(r.read_chains(resp).records)
    monkeypatch.setattr(r, "PAGE_BLOCK", 2)
    assert _as_dict(r.read_chains(resp).records) == whole


def test_numbers_keep_their_source_text(spark):
    body = '[{"price": 1234567890.12345678, "small": 1.90e-7, "whole": 12345678901234567890}]'
    rec = read_mode(responses(spark, [(1, "none", 1, body)]), "none").records.first()["record"]
    assert rec == '{"price":1234567890.12345678,"small":1.90e-7,"whole":12345678901234567890}'


def test_two_values_in_one_body_are_quarantined(spark):
    # Bodies that no sound server sends, made up for the test.
    bodies = ['[{"id":1}][{"id":2}]', '[1]],[[2]', '1,2', ""]
    chains = read_chains(responses(spark, [(n, "none", 1, body) for n, body in enumerate(bodies)]))
    assert chains.records.count() == 0
    assert sorted(r["raw_payload"] for r in chains.quarantine.collect()) == sorted(bodies)


def test_half_a_surrogate_pair_stays_an_escape(spark):
    # A broken escape, made up for the test.
    df = responses(spark, [(1, "none", 1, '[{"id": "a\\ud83d"}, {"id": "\\ud83d\\ude00"}]')])
    recs = sorted(r["record"] for r in read_mode(df, "none").records.collect())
    assert recs == sorted(['{"id":"a\\ud83d"}', '{"id":"\U0001f600"}'])


def test_paged_modes_take_other_record_and_cursor_keys(spark):
    pages = [
        (1, "cursor", 1, '{"items": [{"id": 1}], "after": "x"}'),
        (1, "cursor", 2, '{"items": [{"id": 2}]}'),
        (1, "cursor", 3, '{"items": [{"id": 3}]}'),
        (2, "page", 1, '{"items": [{"id": 4}]}'),
        (3, "offset", 1, '{"items": [{"id": 5}], "total": 1}'),
    ]
    chains = read_chains(responses(spark, pages), results_keys={"/items": "items"}, cursor_keys={"/items": "after"})
    assert ids(chains.records) == [1, 2, 4, 5]
