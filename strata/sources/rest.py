"""Live REST extraction.

Request chains are fetched over HTTP inside tasks, so chains are read in parallel
while each makes its own calls in order (:mod:`strata.sources.chains`).  Every
attempt becomes one row in the shape of the landed-response table
(``api_responses``).  :func:`land_chains` lands them, and later steps read them with
:func:`strata.sources.responses.read_chains` without fetching again.

:func:`fetch_chains` takes the chains from a table.  ``format("strata_rest")`` is a
data source for a short list of chains.  Both take these options:

``token``         bearer token sent as ``Authorization``; never written to rows.
``headers``       JSON object of extra request headers.
``timeout``       seconds per request (default 30).
``rate``          requests per second for the whole read (default 10), shared
                  evenly by the tasks that read.
``retries``       retries on lost connections, 429, 500, 502, 503 and 504
                  (default 3), waiting ``backoff * 2**k`` seconds (``backoff``
                  default 1).
``transport``     ``http`` (default) or ``replay:<json>``: recorded exchanges,
                  ``{"<url>": [{"status", "headers", "body"}, ...]}``, served in
                  order per URL.

The data source also takes ``requests``, a JSON list of chains (``request_id``,
``endpoint``, ``pagination``, ``params``, ``page_size``, ``results_key``,
``cursor_key``), and ``base_url`` and ``source_api`` for all of them.
"""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from strata.operators.loading import Warehouse, max_id
from strata.sources.chains import LOST, RETRIES, RETRY_STATUS, Chain, answer, chain_calls, origin
from strata.sources.responses import KNOWN_MODES, check_modes

# Ship this module to Python workers by value; executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_DDL = (
    "response_id bigint, request_id bigint, source_api string, endpoint string, pagination string, "
    "page_no int, attempt int, params string, status_code int, headers string, body string, "
    "fetched_at timestamp, landed_at timestamp"
)
ATTEMPT_DDL = RESPONSE_DDL.replace("response_id bigint, ", "").replace(", landed_at timestamp", "")
NAMESPACE, TABLE = "staging", "api_attempts"
#: Attempts that a task hands over at a time.
BATCH_ROWS = 64


class SameHost(urllib.request.HTTPRedirectHandler):
    """Follows redirects within a host only, since a request's headers go along."""

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        if origin(newurl) != origin(req.full_url):
            return None
        return super().redirect_request(req, fp, code, msg, headers, newurl)


class HttpTransport:
    def __init__(self, timeout: float):
        self.timeout = timeout
        self.opener = urllib.request.build_opener(SameHost)

    def get(self, url: str, headers: dict):
        req = urllib.request.Request(url, headers=headers)
        try:
            with self.opener.open(req, timeout=self.timeout) as resp:
                return resp.status, dict(resp.headers.items()), resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, dict(err.headers.items()), err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException):
            return LOST, None, ""


class ReplayTransport:
    """Serves recorded exchanges, in order per URL (for tests and trials)."""

    def __init__(self, exchanges: str):
        self.exchanges = {url: list(items) for url, items in json.loads(exchanges).items()}

    def get(self, url: str, headers: dict):
        queue = self.exchanges.get(url)
        if not queue:
            return 404, {}, "{}"
        item = queue.pop(0) if len(queue) > 1 else queue[0]
        return item.get("status", 200), item.get("headers", {}), item.get("body", "")


class Client:
    """Makes the calls of chains one after another, at a share of the allowed rate."""

    def __init__(self, options: dict, readers: int):
        kind = options.get("transport", "http")
        self.transport = ReplayTransport(kind[len("replay:") :]) if kind.startswith("replay:") else HttpTransport(float(options.get("timeout", 30)))
        self.headers = dict(json.loads(options.get("headers", "{}")))
        if options.get("token"):
            self.headers["Authorization"] = f"Bearer {options['token']}"
        rate = float(options.get("rate", 10))
        self.interval = readers / rate if rate > 0 else 0.0
        self.retries, self.backoff = int(options.get("retries", RETRIES)), float(options.get("backoff", 1))
        self.last = 0.0

    def attempts(self, request_id: int, source_api: str | None, chain: Chain) -> Iterator[tuple]:
        """Rows of ``ATTEMPT_DDL``, one per attempt."""
        calls = chain_calls(chain, self.retries)
        call = next(calls)
        while call:
            time.sleep(max(0.0, self.last + self.interval - time.monotonic()))
            self.last = time.monotonic()
            status, headers, body = self.transport.get(call.url, self.headers)
            yield (
                request_id, source_api, chain.endpoint, chain.pagination, call.page_no, call.attempt, call.params,
                status, None if headers is None else json.dumps(headers), body, datetime.now(timezone.utc).replace(tzinfo=None),
            )
            if status in RETRY_STATUS and call.attempt <= self.retries:
                time.sleep(self.backoff * 2 ** (call.attempt - 1))
            try:
                call = calls.send(answer(status, headers, body, chain.pagination, chain.results_key, chain.cursor_key))
            except StopIteration:
                call = None


class ChainPartition(InputPartition):
    def __init__(self, index: int, spec: dict):
        super().__init__(index)
        self.spec = spec


class RestReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.specs = json.loads(options.get("requests", "[]"))
        for spec in self.specs:
            if spec.get("pagination", "none") not in KNOWN_MODES:
                raise ValueError(f"unknown pagination mode(s): {spec.get('pagination')}")

    def partitions(self):
        return [ChainPartition(index, spec) for index, spec in enumerate(self.specs)]

    def read(self, partition):
        spec = partition.spec
        chain = Chain(
            self.options.get("base_url", ""), spec["endpoint"], spec.get("pagination", "none"), int(spec.get("page_size", 100)),
            spec.get("params", {}), spec.get("results_key"), spec.get("cursor_key"),
        )
        client = Client(self.options, len(self.specs))
        for number, row in enumerate(client.attempts(int(spec["request_id"]), self.options.get("source_api"), chain)):
            yield ((partition.value << 33) + number, *row, row[-1])


class RestDataSource(DataSource):
    """``spark.read.format("strata_rest")``: fetch request chains over HTTP, one task per chain."""

    @classmethod
    def name(cls):
        return "strata_rest"

    def schema(self):
        return RESPONSE_DDL

    def reader(self, schema):
        return RestReader(self.options)


def register(spark) -> None:
    """Make ``strata_rest`` available to ``spark.read.format``."""
    spark.dataSource.register(RestDataSource)


def fetch_chains(requests: DataFrame, readers: int | None = None, **options) -> DataFrame:
    """Fetch every chain of a request table; one row per attempt, without id and landing time.

    ``requests`` has ``request_id, source_api, base_url, endpoint, pagination,
    page_size, params, results_key, cursor_key``.  ``readers`` tasks (default: one
    per core) share the chains and the rate.
    """
    check_modes(requests)
    readers = readers or requests.sparkSession.sparkContext.defaultParallelism
    names = [field.split()[0] for field in ATTEMPT_DDL.split(", ")]
    types = [pa.int64(), *[pa.string()] * 3, pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.timestamp("us", "UTC")]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client, rows = Client(options, readers), []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

        for part in batches:
            for spec in part.to_pylist():
                chain = Chain(
                    spec["base_url"], spec["endpoint"], spec["pagination"], spec["page_size"],
                    json.loads(spec["params"] or "{}"), spec["results_key"], spec["cursor_key"],
                )
                for row in client.attempts(spec["request_id"], spec["source_api"], chain):
                    rows.append(row)
                    if len(rows) == BATCH_ROWS:
                        yield batch()
                        rows.clear()
        if rows:
            yield batch()

    columns = ["request_id", "source_api", "base_url", "endpoint", "pagination", "page_size", "params", "results_key", "cursor_key"]
    return requests.select(*columns).repartition(readers, "request_id").mapInArrow(fetch, ATTEMPT_DDL)


def land_chains(wh: Warehouse, requests: DataFrame, attempts, run_time) -> DataFrame:
    """Land the attempts of chains not landed yet; returns the landed table.

    ``attempts`` reads a table of requests, as :func:`fetch_chains` does.  A chain is
    landed whole or not at all, so a rerun fetches only what is missing.
    """
    wh.create_table(NAMESPACE, TABLE, RESPONSE_DDL)
    landed = wh.table(NAMESPACE, TABLE)
    new = requests.join(landed.select("request_id").distinct(), "request_id", "left_anti")
    rows, now = attempts(new), F.lit(run_time).cast("timestamp")
    if "fetched_at" not in rows.columns:
        rows = rows.withColumn("fetched_at", now)
    number = F.monotonically_increasing_id() + max_id(landed, "response_id") + 1
    wh.append(rows.select(number.alias("response_id"), "*", now.alias("landed_at")), NAMESPACE, TABLE)
    return wh.table(NAMESPACE, TABLE)
