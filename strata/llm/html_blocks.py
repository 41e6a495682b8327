"""The text blocks of a web page and the elements that hold them.

A page becomes a list of nodes (its elements, parents first) and the text pieces
of its blocks.  A block is a run of text that no block-level tag interrupts.
Navigation, notices, adverts, forms, reader comments and the like are known by
their tags, roles and names, and are marked as clutter with all that is in them.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements inside a line of text that hold no text of the article.
EMBEDDED = frozenset("script style noscript template button select option optgroup textarea iframe object svg math canvas audio video".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are text themselves rather than containers of an article.
TEXTUAL = HEADINGS | frozenset("p li ul ol dl dt dd pre blockquote figure figcaption table thead tbody tfoot tr address hr".split())
#: An element that ends where the next of its kind starts, up to the element that holds them.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
}
ARTICLES = frozenset(("article", "main"))

CLUTTER_TAGS = EMBEDDED | frozenset("head title nav footer aside dialog menu datalist".split())
CLUTTER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: Words in the class or id of an element that is no part of an article.
CLUTTER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense adsbygoogle sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager topbar toolbar sidebar aside rail widget widgets "
    "footer copyright colophon cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe "
    "subscription signup login search share sharing social related recommended recommendations "
    "comment comments commentlist respond replies disqus".split()
)
HEADER_NAMES = frozenset("header masthead".split())
ARTICLE_NAMES = frozenset("article post entry story".split())
COMMENT_NAMES = frozenset("comment comments reply replies".split())

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_PLAIN = re.compile(r"[^\W\d]+(?:-[^\W\d]+)*")
_HIDDEN = re.compile(r"display\s*:\s*none", re.I)
#: Prefixes that say what a page has rather than what an element is, as in has-sidebar.
_STATE = re.compile(r"^(?:has|no|with|without|is)[-_]", re.I)


class Node(NamedTuple):
    """An element: its parent's position, its tag, the path of tags and classes that leads to it, and its role."""

    parent: int
    tag: str
    path: int
    block: bool
    #: "", "clutter", "wrapper" (clutter unless it holds an article) or "header" (of an article: only headings count).
    kind: str
    article: bool


class Page(NamedTuple):
    nodes: list[Node]
    #: Per block its node and the pieces of its text, each with the node that holds the piece.
    blocks: list[tuple[int, list[tuple[int, str]]]]


def _step(tag: str, classes: str | None) -> str:
    """A tag with its classes, but for those with digits, which number an element or come from a build tool."""
    if not classes:
        return tag
    return ".".join([tag, *sorted({name.lower() for name in classes.split() if _PLAIN.fullmatch(name)})])


def _names(attributes: dict[str, str | None]) -> set[str]:
    named = [*(attributes.get("class") or "").split(), *(attributes.get("id") or "").split()]
    return {word.lower() for name in named if not _STATE.match(name) for word in _WORD.findall(name)}


def _kind(tag: str, attributes: dict[str, str | None], in_article: bool) -> str:
    if tag in ("html", "body", "a"):
        return ""
    if not attributes:
        if tag in CLUTTER_TAGS:
            return "clutter"
        return "wrapper" if tag == "form" or tag == "header" and not in_article else "header" if tag == "header" else ""
    if "hidden" in attributes or _HIDDEN.search(attributes.get("style") or ""):
        return "clutter"
    names = _names(attributes)
    if tag in ARTICLES:
        return "clutter" if names & COMMENT_NAMES else ""
    if tag == "form":
        return "wrapper"
    if tag in CLUTTER_TAGS or (attributes.get("role") or "").lower() in CLUTTER_ROLES:
        return "clutter"
    if names & CLUTTER_NAMES and tag not in HEADINGS:
        return "wrapper"
    if tag == "header" or names & HEADER_NAMES and tag not in HEADINGS:
        return "header" if in_article or names & ARTICLE_NAMES else "wrapper"
    return ""


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "", 0, True, "", False)]
        self.blocks: list[tuple[int, list[tuple[int, str]]]] = []
        self.open = [0]
        self.tags: Counter[str] = Counter()
        self.articles = 0
        self.pieces: list[tuple[int, str]] = []

    def updatepos(self, i: int, j: int) -> int:
        """Keep no line numbers."""
        return j

    def end_block(self) -> None:
        if self.pieces:
            holder = next(node for node in reversed(self.open) if self.nodes[node].block)
            self.blocks.append((holder, self.pieces))
            self.pieces = []

    def close_to(self, depth: int) -> None:
        """Close the open elements from this depth on."""
        closed = [self.nodes[number] for number in self.open[depth:]]
        if any([node.block for node in closed]):
            self.end_block()
        for node in closed:
            self.articles -= node.article
            self.tags[node.tag] -= 1
        del self.open[depth:]

    def find(self, tags: set[str], within: set[str] | frozenset[str] = frozenset()) -> int | None:
        """The depth of the innermost open element with one of these tags, looked for up to the tags of ``within``."""
        if not any([self.tags[tag] for tag in tags]):
            return None
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[depth]].tag
            if tag in tags:
                return depth
            if tag in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append((self.open[-1], " "))
            return
        block = tag not in INLINE and tag not in EMBEDDED and (tag == "hr" or tag not in VOID)
        if block:
            self.end_block()
            paragraph = self.find({"p"}, {"table", "td", "th", "button", "object"})
            if paragraph is not None:
                self.close_to(paragraph)
            if tag in SIBLINGS:
                earlier = self.find(*SIBLINGS[tag])
                if earlier is not None:
                    self.close_to(earlier)
        if tag in VOID:
            return
        attributes = dict(attrs)
        parent = self.open[-1]
        path = self.nodes[parent].path
        if block:
            path = xxhash.xxh3_64_intdigest(_step(tag, attributes.get("class")), seed=path)
        article = tag in ARTICLES or (attributes.get("role") or "").lower() == "main" or attributes.get("itemprop") == "articleBody"
        kind = _kind(tag, attributes, self.articles > 0)
        article = article and not kind
        self.nodes.append(Node(parent, tag, path, block, kind, article))
        self.open.append(len(self.nodes) - 1)
        self.tags[tag] += 1
        self.articles += article

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.tags[tag]:
            return
        if tag in INLINE or tag in EMBEDDED:
            # Text marks don't close the blocks that opened inside them.
            for depth in range(len(self.open) - 1, 0, -1):
                node = self.nodes[self.open[depth]]
                if node.tag == tag:
                    self.close_to(depth)
                if node.tag == tag or node.block:
                    return
            return
        depth = self.find({tag})
        if depth is not None:
            self.close_to(depth)

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))


def read_page(html: str) -> Page:
    """Parse a page, however broken its markup is."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return Page(reader.nodes, reader.blocks)
