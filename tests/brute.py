"""Brute-force Python readers of recorded responses, walking each chain page by page.

They restate the reading rules imperatively so the distributed readers can be
checked against them.
"""

from __future__ import annotations

import json
import re

import duckdb

from strata.tables import table_path

RESULTS_KEYS = {"/global": "data", "/search/trending": "coins"}


def canon(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse(body):
    try:
        return True, json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return False, None


def load_responses(folder: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{table_path(folder, 'api_responses')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def best_pages(rows):
    pages = {}
    for r in rows:
        if r["status_code"] != 200:
            continue
        key = (r["request_id"], r["page_no"])
        if key not in pages or (r["attempt"], r["response_id"]) > (pages[key]["attempt"], pages[key]["response_id"]):
            pages[key] = r
    return pages


def results_key(endpoint: str) -> str:
    if endpoint in RESULTS_KEYS:
        return RESULTS_KEYS[endpoint]
    if re.match(r"^/subjects/[^/]+\.json$", endpoint or ""):
        return "works"
    return "results"


def page_records(value, mode, key):
    if isinstance(value, list):
        return value
    if mode == "none":
        if isinstance(value, dict):
            if key in value:
                inner = value[key]
                return inner if isinstance(inner, list) else [inner]
            return [value]
        return [value]
    if isinstance(value, dict):
        for k in ("results", "data") if mode == "link" else ("results",):
            if isinstance(value.get(k), list):
                return value[k]
    return []


def link_origin(headers):
    if headers is None:
        return None
    try:
        h = json.loads(headers)
    except ValueError:
        return None
    link = next((v for k, v in h.items() if k.lower() == "link"), None)
    if not link:
        return None
    m = re.search(r'<([^>]*)>\s*;[^,]*rel\s*=\s*"?next"?', link)
    if not m:
        return None
    o = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+)", m.group(1))
    return o.group(1).lower() if o else None


def read_chain(pages, request_id):
    """Records (page_no, position, record) and invalid page numbers of one chain."""
    out, invalid = [], []
    running = 0
    origin1 = None
    page_no = 1
    while (request_id, page_no) in pages:
        p = pages[(request_id, page_no)]
        mode = p["pagination"]
        ok, value = parse(p["body"])
        recs = page_records(value, mode, results_key(p["endpoint"])) if ok else []
        if not ok:
            invalid.append(page_no)
        for i, r in enumerate(recs):
            out.append((page_no, i, canon(r)))
        running += len(recs)
        if mode == "none":
            break
        if mode == "page" and not recs:
            break
        if mode == "offset":
            total = value.get("total") if ok and isinstance(value, dict) else None
            if not recs or (isinstance(total, (int, float)) and running >= total) or (page_no == 1 and isinstance(value, list)):
                break
        if mode == "cursor":
            cursor = value.get("next_cursor") if ok and isinstance(value, dict) else None
            if not recs or cursor in (None, ""):
                break
        if mode == "link":
            origin = link_origin(p["headers"])
            if page_no == 1:
                origin1 = origin
            if origin is None or origin1 is None or origin != origin1:
                break
        page_no += 1
    return out, invalid


def read_all(folder: str, mode: str | None = None, endpoint=None):
    """``{(request_id, page_no, position): record}`` of every chain (optionally one mode or endpoint)."""
    rows = load_responses(folder)
    pages = best_pages(rows)
    chains = {r["request_id"] for r in rows}
    result = {}
    for rid in chains:
        first = pages.get((rid, 1))
        if first is None:
            continue
        if mode is not None and first["pagination"] != mode:
            continue
        if endpoint is not None and not endpoint(first["endpoint"]):
            continue
        recs, _ = read_chain(pages, rid)
        for page_no, pos, rec in recs:
            result[(rid, page_no, pos)] = rec
    return result


def table_rows(folder: str, name: str) -> list[dict]:
    cur = duckdb.connect().execute(f"SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return [dict(zip([d[0] for d in cur.description], r)) for r in cur.fetchall()]


def live_attempts(folder: str) -> list[tuple]:
    """Every attempt at the recorded API, each chain followed page by page."""
    replies = {}
    for r in table_rows(folder, "api_replies"):
        key = (r["request_id"], r["url"], r["attempt"])
        if key not in replies or r["reply_id"] < replies[key]["reply_id"]:
            replies[key] = r
    out = []
    for q in table_rows(folder, "api_requests"):
        mode, size, base = q["pagination"], q["page_size"], json.loads(q["params"])
        host = re.match(r"\w+://[^/]+", q["base_url"])[0]
        key, cursor_key = q["results_key"] or "results", q["cursor_key"] or "next_cursor"
        page, got, cursor, link = 0, 0, None, None
        while True:
            page += 1
            sent = dict(base)
            if mode == "page":
                sent |= {"page": page, "per_page": size}
            if mode == "offset":
                sent |= {"offset": got, "limit": size}
            if mode == "cursor":
                sent |= {"limit": size} | ({"cursor": cursor} if page > 1 else {})
            if mode == "link":
                sent |= {"per_page": size}
            url = q["base_url"] + q["endpoint"] + ("?" + "&".join(f"{k}={sent[k]}" for k in sorted(sent)) if sent else "")
            if link:
                url, sent = link, {}
            for attempt in (1, 2, 3, 4):
                r = replies.get((q["request_id"], url, attempt), {"status_code": 0, "headers": None, "body": ""})
                seen = (r["status_code"], r["headers"], r["body"])
                out.append((q["request_id"], page, attempt, q["source_api"], q["endpoint"], mode, canon(sent), *seen))
                if r["status_code"] not in (0, 429, 500, 502, 503, 504):
                    break
            if r["status_code"] != 200 or mode == "none":
                break
            ok, value = parse(r["body"])
            if mode == "link":
                heads = json.loads(r["headers"] or "{}")
                found = re.search(r'<([^<>]*)>; rel="next"', heads.get("Link", ""))
                link = found and found[1]
                if not link or not link.startswith(host + "/"):
                    break
                continue
            records = value if isinstance(value, list) else value.get(key) if isinstance(value, dict) else []
            records = records if isinstance(records, list) else []
            got += len(records)
            if not records:
                break
            if mode == "offset":
                total = value.get("total") if isinstance(value, dict) else None
                if total is not None and got >= total or page == 1 and isinstance(value, list):
                    break
            if mode == "cursor":
                cursor = value.get(cursor_key) if isinstance(value, dict) else None
                if not cursor:
                    break
    return out
