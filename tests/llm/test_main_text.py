"""Main text of web pages; all pages are made up for the test."""

from __future__ import annotations

import pytest

from strata.llm.main_text import extract_main_text

PROSE = "This paragraph is long enough to be worth reading, and it has no links."


def page(article: str, around: str = "") -> str:
    return (
        '<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>'
        f'<nav><ul><li><a href="/">Home</a></ul></nav><div id="page"><div class="post-7 body">{article}</div>{around}</div>'
        '<form><input><label>Your mail</label></form><div class="cookie-notice">We use cookies.</div><footer>&copy; all</footer>'
    )


CASES = {
    "plain": (page(f"<h1>A &lt; B</h1><p>{PROSE}<p>Second&nbsp; one\n with <b>marks</b>.<br>Line."), f"A < B\n\n{PROSE}\n\nSecond one with marks. Line."),
    "short, by its neighbours": (page("<p>No.", f"<div class='box'><p>{PROSE} {PROSE}</div>"), "No."),
    "advert, script and comments inside": (
        page(f"<p>{PROSE}<script>var t='</p>'</script> On.</p><div class=ad>Buy!</div><ul><li>one<li>two</ul><section id=comments><p>{PROSE * 9}</section>"),
        f"{PROSE} On.\n\none\n\ntwo",
    ),
    "empty article": (page(""), ""),
    "null": (None, ""),
    "empty": ("", ""),
    "no markup": ("Just text &amp; more", "Just text & more"),
    "long and deep": ("<div>" * 5000 + PROSE * 2000, PROSE * 2000),
}


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, "https://News.example.org:80/a?b#c", html, "own", 1) for i, (html, _) in enumerate(CASES.values())]
    # Enough usual pages for the host to agree on, and one page without a URL.
    rows += [(100 + i, "http://news.example.org/x", page(f"<p>{PROSE} {i}"), None, None) for i in range(20)]
    rows += [(200, None, page(f"<p>{PROSE}"), None, None), (None, "nonsense", "<p>x", None, None), (0, rows[0][1], rows[0][2], None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host int")
    assert extract_main_text(table.limit(0)).count() == 0
    found = extract_main_text(table).collect()
    assert len(found) == len(rows)
    assert all(row["n_chars"] == len(row["text"]) for row in found)
    return {row["page_id"]: row["text"] for row in found}


@pytest.mark.parametrize("case", CASES)
def test_page(texts, case):
    assert texts[list(CASES).index(case)] == CASES[case][1]


def test_pages_without_a_host(texts):
    assert texts[200] == PROSE and texts[None] == "x"
