"""The live REST source, fetching through a replay transport (no network, no server)."""

from __future__ import annotations

import json
import urllib.request
from datetime import datetime

import pytest
from brute import live_attempts

from strata import jobs
from strata.operators.loading import Warehouse
from strata.sources import rest
from strata.sources.chains import replay_chains
from strata.sources.responses import read_chains

BASE = "https://api.example.test"


def exchanges(mapping):
    return f"replay:{json.dumps(mapping)}"


def read(spark, transport, specs, **opts):
    rest.register(spark)
    reader = spark.read.format("strata_rest").option("requests", json.dumps(specs)).option("base_url", BASE)
    reader = reader.option("transport", transport).option("rate", "1000").option("backoff", "0")
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load()


def ids(df):
    return sorted(json.loads(r["record"])["id"] for r in read_chains(df).records.collect())


def test_page_mode_with_retry(spark):
    t = exchanges(
        {
            f"{BASE}/items?page=1&per_page=2&vs=usd": [{"body": '[{"id":1},{"id":2}]'}],
            f"{BASE}/items?page=2&per_page=2&vs=usd": [
                {"status": 429, "body": '{"error":"slow down"}'},
                {"body": '[{"id":3}]'},
            ],
            f"{BASE}/items?page=3&per_page=2&vs=usd": [{"body": "[]"}],
        },
    )
    df = read(spark, t, [{"request_id": 1, "endpoint": "/items", "pagination": "page", "page_size": 2, "params": {"vs": "usd"}}], source_api="api")
    rows = df.orderBy("page_no", "attempt").collect()
    assert [(r["page_no"], r["attempt"], r["status_code"]) for r in rows] == [(1, 1, 200), (2, 1, 429), (2, 2, 200), (3, 1, 200)]
    assert ids(df) == [1, 2, 3]


def test_cursor_and_offset_modes(spark):
    t = exchanges(
        {
            f"{BASE}/trades?limit=2": [{"body": '{"results":[{"id":41},{"id":42}],"next_cursor":"after-42"}'}],
            f"{BASE}/trades?cursor=after-42&limit=2": [{"body": '{"results":[{"id":43}]}'}],
            f"{BASE}/venues?limit=3&offset=0": [{"body": '{"total":4,"results":[{"id":51},{"id":52},{"id":53}]}'}],
            f"{BASE}/venues?limit=3&offset=3": [{"body": '{"total":4,"results":[{"id":54}]}'}],
        },
    )
    specs = [
        {"request_id": 1, "endpoint": "/trades", "pagination": "cursor", "page_size": 2},
        {"request_id": 2, "endpoint": "/venues", "pagination": "offset", "page_size": 3},
    ]
    df = read(spark, t, specs)
    assert df.rdd.getNumPartitions() == 2
    assert sorted(ids(df)) == [41, 42, 43, 51, 52, 53, 54]


def test_link_mode_stops_at_other_host(spark):
    def link(u):
        return {"Link": f"<{u}>; rel=\"next\""}

    t = exchanges(
        {
            f"{BASE}/l?per_page=5": [{"body": '[{"id":1}]', "headers": link(f"{BASE}/l?cursor=2")}],
            f"{BASE}/l?cursor=2": [{"body": "[]", "headers": link(f"{BASE}/l?cursor=3")}],
            f"{BASE}/l?cursor=3": [{"body": '[{"id":3}]', "headers": link("https://elsewhere.test/l?cursor=4")}],
            "https://elsewhere.test/l?cursor=4": [{"body": '[{"id":4}]'}],
        },
    )
    df = read(spark, t, [{"request_id": 1, "endpoint": "/l", "pagination": "link", "page_size": 5}])
    assert df.count() == 3 and ids(df) == [1, 3]


def test_token_is_not_landed(spark):
    # A made-up token for the test.
    t = exchanges({f"{BASE}/g": [{"body": '{"data":{"x":1}}'}]})
    df = read(spark, t, [{"request_id": 9, "endpoint": "/g", "pagination": "none"}], token="test-token-123")
    rows = df.collect()
    assert len(rows) == 1 and all("test-token-123" not in str(v) for v in rows[0])


def test_unknown_mode_is_rejected(spark):
    t = exchanges({})
    with pytest.raises(Exception, match="scroll"):
        read(spark, t, [{"request_id": 1, "endpoint": "/x", "pagination": "scroll"}]).collect()


REQUESTS = (
    "request_id bigint, source_api string, base_url string, endpoint string, pagination string, page_size int, "
    "params string, results_key string, cursor_key string"
)
REPLIES = "reply_id bigint, request_id bigint, url string, attempt int, status_code int, headers string, body string"


def test_chains_of_a_table_are_fetched_and_landed_once(spark):
    t = exchanges(
        {
            f"{BASE}/a?page=1&per_page=2": [{"body": '{"items":[{"id":1}]}'}],
            f"{BASE}/a?page=2&per_page=2": [{"body": '{"items":[]}'}],
            f"{BASE}/b?kind=x": [{"status": 500, "body": ""}, {"body": '[{"id":2}]'}],
        }
    )
    requests = spark.createDataFrame(
        [(5_000_000_000_000, "api", BASE, "/a", "page", 2, "{}", "items", None), (6, "api", BASE, "/b", "none", 2, '{"kind":"x"}', None, None)],
        REQUESTS,
    )
    asked = []

    def attempts(chains):
        asked.append(chains.count())
        return rest.fetch_chains(chains, readers=2, transport=t, rate=1000, backoff=0, token="made-up-token")

    wh = Warehouse(spark, prefix="live_table_")
    for _ in range(2):
        rows = rest.land_chains(wh, requests, attempts, datetime(2026, 1, 1)).collect()
    assert asked == [2, 0]
    assert sorted((r["request_id"], r["page_no"], r["attempt"], r["status_code"], r["params"]) for r in rows) == [
        (6, 1, 1, 500, '{"kind":"x"}'), (6, 1, 2, 200, '{"kind":"x"}'),
        (5_000_000_000_000, 1, 1, 200, '{"page":1,"per_page":2}'), (5_000_000_000_000, 2, 1, 200, '{"page":2,"per_page":2}'),
    ]
    assert len({r["response_id"] for r in rows}) == 4 and "made-up-token" not in str(rows)


def test_redirects_to_another_host_are_refused():
    request = urllib.request.Request(f"{BASE}/a", headers={"Authorization": "Bearer made-up-token"})
    follow = rest.SameHost().redirect_request
    assert follow(request, None, 302, "", {}, "https://elsewhere.test/a") is None
    assert follow(request, None, 302, "", {}, f"{BASE}/b").full_url == f"{BASE}/b"


def test_lost_connection_has_no_body():
    # Nothing listens at a port that is never opened.
    assert rest.HttpTransport(0.2).get("http://127.0.0.1:9/", {}) == (0, None, "")


def test_links_in_a_circle_end(spark):
    headers = json.dumps({"link": f'<{BASE}/l?c=1>; rel="prev", <{BASE}/l?c=2>; rel="next"'})
    requests = spark.createDataFrame([(1, "api", BASE, "/l", "link", 5, None, None, None)], REQUESTS)
    replies = [(1, 1, f"{BASE}/l?per_page=5", 1, 200, headers, "no json"), (2, 1, f"{BASE}/l?c=2", 1, 200, headers, "[]")]
    rows = replay_chains(requests, spark.createDataFrame(replies, REPLIES)).collect()
    assert sorted((r["page_no"], r["params"]) for r in rows) == [(1, '{"per_page":5}'), (2, "{}")]


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_recorded_api_is_read_as_by_a_plain_reader(spark, folder, request):
    path = request.getfixturevalue(folder)
    landed = jobs.rest_live_scan(spark, path)
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in landed.schema) == rest.RESPONSE_DDL
    rows = landed.collect()
    assert len({r["response_id"] for r in rows}) == len(rows)
    columns = ["request_id", "page_no", "attempt", "source_api", "endpoint", "pagination", "params", "status_code", "headers", "body"]
    assert sorted((tuple(r[c] for c in columns) for r in rows), key=str) == sorted(live_attempts(path), key=str)
