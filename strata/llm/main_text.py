"""The main text of web pages, by paths that the pages of a host agree on.

Each page scores its containers and votes for the path of tags and classes that
leads to the best one.  Votes are counted per host, and every page is read again
at a path that won on its host.  So a page whose article is short, or shorter
than what surrounds it, is read where its neighbours have their articles.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.llm.html_blocks import HEADINGS, TEXTUAL, Page, read_page
from strata.llm.storage import saved
from strata.llm.words import parts

#: A path wins on a host if this share of its pages vote for it, which leaves at most ten winners.
WINNING_SHARE = 0.1
#: Characters that a block must have before it counts for its container, and what a linked character costs.
BLOCK_COST, LINK_COST = 10, 2


class MainText:
    """A page with the worth of its containers."""

    def __init__(self, html: str) -> None:
        self.page: Page = read_page(html)
        nodes = self.page.nodes
        frame = self._frames()
        self.clutter, self.linked, self.header = [False], [False], [False]
        for i, node in enumerate(nodes[1:], 1):
            own = node.kind == "clutter" or node.kind == "wrapper" and not frame[i]
            self.clutter.append(own or self.clutter[node.parent])
            self.linked.append(node.tag == "a" or self.linked[node.parent])
            header = node.kind == "header" or self.header[node.parent]
            self.header.append(header and node.tag not in HEADINGS)
        self.fit = [i for i, node in enumerate(nodes) if node.block and node.tag not in TEXTUAL and not self.clutter[i]]
        self.texts = [self._text(pieces) for _, pieces in self.page.blocks]
        self.worth = [0] * len(nodes)
        for (holder, pieces), text in zip(self.page.blocks, self.texts):
            if text:
                links = sum(len(piece) for node, piece in pieces if self.linked[node] and not self.clutter[node])
                cost = 0 if nodes[holder].tag in HEADINGS else BLOCK_COST
                self.worth[holder] += len(text) - LINK_COST * min(links, len(text)) - cost
        for i in range(len(nodes) - 1, 0, -1):
            self.worth[nodes[i].parent] += self.worth[i]

    def _frames(self) -> list[bool]:
        """Which elements frame a page, whatever their names: they hold an article, or a headline and most of the text."""
        nodes = self.page.nodes
        article, headline, size = [node.article for node in nodes], [node.tag == "h1" for node in nodes], [0] * len(nodes)
        for _, pieces in self.page.blocks:
            for node, piece in pieces:
                if nodes[node].tag not in ("script", "style"):
                    size[node] += len(piece)
        for i in range(len(nodes) - 1, 0, -1):
            parent = nodes[i].parent
            article[parent] |= article[i]
            headline[parent] |= headline[i]
            size[parent] += size[i]
        return [a or h and 2 * n > size[0] for a, h, n in zip(article, headline, size)]

    def _text(self, pieces: list[tuple[int, str]]) -> str:
        return " ".join("".join(piece for node, piece in pieces if not self.clutter[node] and not self.header[node]).split())

    def best(self) -> int:
        """The container worth most; one marked as an article if it has half of that."""
        nodes = self.page.nodes
        fit = self.fit
        # Among equals the innermost, which comes last.
        best = max(fit, key=lambda i: (self.worth[i], i))
        marked = max((i for i in fit if nodes[i].article), key=lambda i: (self.worth[i], i), default=best)
        return marked if 2 * self.worth[marked] >= self.worth[best] else best

    def containers(self) -> tuple[list[int], list[int], list[int]]:
        """The paths of all containers, and the places of their first and past their last text."""
        nodes = self.page.nodes
        first, last = [len(self.texts)] * len(nodes), [0] * len(nodes)
        for place, (holder, _) in enumerate(self.page.blocks):
            first[holder], last[holder] = min(first[holder], place), place + 1
        for i in range(len(nodes) - 1, 0, -1):
            parent = nodes[i].parent
            first[parent], last[parent] = min(first[parent], first[i]), max(last[parent], last[i])
        own = [i for i in self.fit if nodes[i].path]
        return [signed(nodes[i].path) for i in own], [first[i] for i in own], [max(last[i], first[i]) for i in own]


def signed(path: int) -> int:
    """A path's number as Spark's long."""
    return path - (1 << 64) if path >> 63 else path


PARSED = "page_id long, url string, host string, vote long, best long, texts array<string>, paths array<long>, starts array<int>, ends array<int>"
_TYPES = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts and containers of pages, with the path that each votes for (none if no container is worth reading)."""
    for batch in batches:
        for part in parts(batch, "html"):
            rows = []
            for html in part.column("html"):
                page = MainText(html.as_py() or "")
                best = page.best()
                path = signed(page.page.nodes[best].path)
                rows.append((path if page.worth[best] > 0 else None, path, page.texts, *page.containers()))
            parsed = [pa.array(values, kind) for values, kind in zip(zip(*rows), _TYPES)]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], *parsed], [field.split()[0] for field in PARSED.split(", ")])


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without port and user; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def winning_paths(parsed: DataFrame) -> DataFrame:
    """Per ``host``, the ``winners``: paths that a tenth of its voting pages chose, most votes first."""
    votes = parsed.where("vote IS NOT NULL").groupBy("host", "vote").agg(F.count(F.lit(1)).alias("votes"))
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("host"))
    return (
        votes.withColumn("share", share)
        .where(F.col("share") >= WINNING_SHARE)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("order"), "vote"))).alias("ranked"))
        .select("host", F.col("ranked.vote").alias("winners"))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are left out.
    A page is read at its own best container if that path won on its host, else
    at the first winning path it has, else at its own best container.  Blocks are
    joined by an empty line, with white space inside a block turned into single
    spaces.  A null or empty page has an empty text.  Pages without a URL vote
    together, and repeated pages are all read.
    """
    source = pages.select(F.col("page_id").cast("long"), "url", host_of(F.col("url")).alias("host"), "html")
    parsed = saved(source.mapInArrow(parse, PARSED))
    # Stored, so that Spark knows its size when it chooses the join.
    winners = saved(winning_paths(parsed))
    won = F.coalesce("winners", F.array())
    path = F.coalesce(F.when(F.array_contains(won, F.col("vote")), F.col("vote")), F.get(F.array_intersect(won, "paths"), F.lit(0)), F.col("best"))
    places = F.filter(F.arrays_zip("paths", "starts", "ends"), lambda held: held["paths"] == F.col("path"))
    blocks = F.flatten(F.transform(places, lambda held: F.slice("texts", held["starts"] + 1, held["ends"] - held["starts"])))
    text = F.when(F.col("path") == 0, F.array_join(F.filter("texts", lambda block: block != ""), "\n\n"))
    return (
        parsed.join(winners, "host", "left")
        .withColumn("path", path)
        .select("page_id", "url", F.coalesce(text, F.array_join(F.filter(blocks, lambda block: block != ""), "\n\n")).alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
