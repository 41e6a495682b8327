"""The calls of a request chain: what to ask next, and when to stop.

A chain is one request that may take many pages.  :func:`chain_calls` makes its
calls one by one, and every answer decides the call after it.  Who answers is up
to the caller: an API over HTTP (:mod:`strata.sources.rest`) or recorded replies
(:func:`replay_chains`).  A chain ends where reading its recorded pages would end
(see :mod:`strata.sources.responses`).
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Generator
from typing import NamedTuple
from urllib.parse import urlencode, urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from strata.functions.json import loads, records_of
from strata.sources.responses import DEFAULT_RESULTS_KEY, KNOWN_MODES, check_modes

# Ship these helpers to Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Status of an attempt whose connection was lost.
LOST = 0
RETRY_STATUS = (LOST, 429, 500, 502, 503, 504)
RETRIES = 3

_NEXT = re.compile(r'<([^>]*)>\s*;[^,]*rel\s*=\s*"?next"?')


class Chain(NamedTuple):
    """What a chain asks for; ``params`` is its query besides the paging fields."""

    base_url: str
    endpoint: str
    pagination: str = "none"
    page_size: int = 100
    params: dict = {}
    results_key: str | None = None
    cursor_key: str | None = None


class Call(NamedTuple):
    page_no: int
    attempt: int
    url: str
    #: The query sent, as compact JSON; empty for a link that is called as it stands.
    params: str


class Answer(NamedTuple):
    """What of a reply decides the next call."""

    status: int
    records: int = 0
    bare_list: bool = False
    total: float | None = None
    cursor: str | None = None
    next_url: str | None = None


def origin(url: str) -> str:
    """Lower-case scheme and host of a URL."""
    parts = urlsplit(url)
    return f"{parts.scheme}://{parts.netloc}".lower()


def next_link(headers: dict | None) -> str | None:
    """URL of the ``rel="next"`` entry of a Link header."""
    link = next((value for name, value in (headers or {}).items() if name.lower() == "link"), None)
    found = _NEXT.search(link or "")
    return found[1] if found else None


def _number(value) -> float | None:
    try:
        return None if value is None or isinstance(value, bool) else float(value)
    except (TypeError, ValueError):
        return None


def answer(status: int, headers: dict | None, body: str | None, chain_mode: str, results_key=None, cursor_key=None) -> Answer:
    """Read a reply.  A body that is not JSON has no records, but its headers may still lead on."""
    link = next_link(headers) if chain_mode == "link" else None
    try:
        value = loads(body or "")
    except (ValueError, RecursionError):
        return Answer(status, next_url=link)
    fields = value if isinstance(value, dict) else {}
    cursor = fields.get(cursor_key or "next_cursor")
    return Answer(
        status,
        len(records_of(value, chain_mode, results_key or DEFAULT_RESULTS_KEY)),
        isinstance(value, list),
        _number(fields.get("total")),
        None if cursor is None or cursor == "" else str(cursor),
        link,
    )


def _query(chain: Chain, offset: int, page_no: int, cursor: str | None) -> dict:
    size = chain.page_size
    paging = {
        "page": {"page": page_no, "per_page": size},
        "offset": {"offset": offset, "limit": size},
        "cursor": {"limit": size} | ({"cursor": cursor} if cursor else {}),
        "link": {"per_page": size},
    }
    return {**chain.params, **paging.get(chain.pagination, {})}


def chain_calls(chain: Chain, retries: int = RETRIES) -> Generator[Call, Answer, None]:
    """Yield the calls of a chain; send the answer to each.

    Lost connections and the statuses of ``RETRY_STATUS`` are tried again up to
    ``retries`` times a page.  A page that never gets status 200 ends the chain,
    as does a next link to another scheme or host, or to a page called before.
    """
    if chain.pagination not in KNOWN_MODES:
        raise ValueError(f"unknown pagination mode(s): {chain.pagination}")
    page_no, seen, cursor, url, called = 1, 0, None, None, set()
    while True:
        query = {} if url else _query(chain, seen, page_no, cursor)
        target = url or f"{chain.base_url.rstrip('/')}{chain.endpoint}" + (f"?{urlencode(sorted(query.items()))}" if query else "")
        if target in called:
            return
        called.add(target)
        sent = json.dumps(query, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        for attempt in range(1, retries + 2):
            reply = yield Call(page_no, attempt, target, sent)
            if reply.status not in RETRY_STATUS:
                break
        seen += reply.records
        if reply.status != 200 or chain.pagination == "none":
            return
        if chain.pagination == "link":
            # A request may carry a token, which no other host may see.
            if not reply.next_url or origin(reply.next_url) != origin(chain.base_url):
                return
            url = reply.next_url
        elif not reply.records:
            return
        elif chain.pagination == "offset" and (page_no == 1 and reply.bare_list or reply.total is not None and seen >= reply.total):
            return
        elif chain.pagination == "cursor" and not reply.cursor:
            return
        cursor, page_no = reply.cursor, page_no + 1


ANSWER = StructType(
    [
        StructField("status", LongType()),
        StructField("records", LongType()),
        StructField("bare_list", BooleanType()),
        StructField("total", DoubleType()),
        StructField("cursor", StringType()),
        StructField("next_url", StringType()),
    ]
)


@F.pandas_udf(ANSWER)
def _answers(replies: pd.DataFrame) -> pd.DataFrame:
    read = [
        answer(row.status_code, json.loads(row.headers) if row.headers else None, row.body, row.pagination, row.results_key, row.cursor_key)
        for row in replies.itertuples()
    ]
    return pd.DataFrame(read, columns=ANSWER.fieldNames())


def replay_chains(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Every attempt that reading ``requests`` makes, answered from recorded ``replies``.

    A call is answered by the reply with its ``request_id``, ``url`` and
    ``attempt`` (the lowest ``reply_id`` of several); without one the connection
    was lost.  Bodies are read where they lie, and only a few numbers per reply
    are brought together by chain, which then makes its calls in order.  Gives the
    columns of ``requests`` that name the chain, the call and the reply as landed.
    """
    check_modes(requests)
    keys = requests.select("request_id", "pagination", "results_key", "cursor_key")
    facts = replies.join(keys, "request_id").select(
        "request_id", "url", "attempt", "reply_id",
        _answers(F.struct("status_code", "headers", "body", "pagination", "results_key", "cursor_key")).alias("answer"),
    ).select("request_id", "url", "attempt", "reply_id", "answer.*")

    def walk(request: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        answers = {}
        for reply in known.sort_values("reply_id", ascending=False).itertuples():
            fields = (getattr(reply, name) for name in Answer._fields)
            answers[reply.url, reply.attempt] = (reply.reply_id, Answer(*(None if field != field else field for field in fields)))
        made = []
        for row in request.itertuples():
            keys = (None if key != key else key for key in (row.results_key, row.cursor_key))
            calls = chain_calls(Chain(row.base_url, row.endpoint, row.pagination, row.page_size, json.loads(row.params or "{}"), *keys))
            call = next(calls)
            while call:
                reply_id, reply = answers.get((call.url, call.attempt), (None, Answer(LOST)))
                made.append((row.request_id, call.page_no, call.attempt, call.params, reply_id))
                try:
                    call = calls.send(reply)
                except StopIteration:
                    call = None
        return pd.DataFrame(made, columns=["request_id", "page_no", "attempt", "params", "reply_id"]).astype({"reply_id": "Int64"})

    calls = requests.groupBy("request_id").cogroup(facts.groupBy("request_id")).applyInPandas(
        walk, "request_id long, page_no int, attempt int, params string, reply_id long"
    )
    named = requests.select(F.col("request_id").alias("_chain"), "source_api", "endpoint", "pagination")
    answered = replies.select("reply_id", "status_code", "headers", "body")
    return (
        calls.join(answered, "reply_id", "left")
        .join(named, F.col("request_id") == F.col("_chain"))
        .select(
            "request_id", "source_api", "endpoint", "pagination", "page_no", "attempt", "params",
            F.coalesce("status_code", F.lit(LOST)).alias("status_code"), "headers", F.coalesce("body", F.lit("")).alias("body"),
        )
    )
