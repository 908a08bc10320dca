"""The main text of web pages, separated from what surrounds it by a minimum cut."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE)
"""A comment, a declaration or a tag."""
NAMES = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

RAW = {name: re.compile(rf"</{name}[^>]*+(?:>|\Z)|\Z", re.IGNORECASE)
       for name in ("script", "style", "title", "textarea", "noscript", "iframe")}
"""Elements that hold no text of the page and in which other tags mean nothing."""
SILENT = frozenset("audio button canvas head math object select svg template video".split())
"""Other elements that hold no text of the page."""
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split())
"""Elements that begin a block of text of their own and end the one before."""
LINES = frozenset("br td th".split())
"""Elements that part words within a block."""

SURROUNDING = frozenset("nav footer aside menu dialog search".split())
SURROUNDING_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo consent cookie "
    "cookies disclaimer disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion promoted recommended related replies reply search share sharing sidebar skip social sponsor "
    "sponsored subscribe subscription tags toolbar widget".split())
"""Words in the classes, ids and roles of elements that hold menus, notices and other surroundings."""
MAIN_NAMES = frozenset("article entry main post story".split())
LEGAL = re.compile(r"©|\bcopyright\b|\ball rights reserved\b", re.IGNORECASE)

IN_MAIN, IN_FORM, IN_SURROUNDING = 8, -3, -12
"""What the element around a block says about it: above 0 for main text, below 0 for surroundings."""
LONG_TEXT, SHORT_TEXT, MOSTLY_LINKS, LEGAL_LINE = 4, 2, -7, -6
"""What the text of a block says; a long one has ``LONG_CHARACTERS`` outside links."""
LONG_CHARACTERS = 100
NEXT_ON_PAGE, NEXT_IN_ELEMENT = 1, 2
"""What it costs to part a block from the one before it on the page, and from the one before it in the same element."""


@dataclass(slots=True)
class Element:
    name: str
    says: int | None
    """About the text in it; None if that is no text of the page."""
    own: int = -1
    """The last block that is directly in it."""
    latest: int = -1
    """The last block that is in it or directly in an element of it."""


@dataclass(slots=True)
class Block:
    text: str
    says: int
    before: int
    """The block before it in the same element, or -1."""


def element_says(name: str, attributes: str, outer: int) -> int:
    """What an element says about its text, ``outer`` being what the element around it says."""
    if name == "main":
        return IN_MAIN
    if name in ("html", "body") or outer == IN_SURROUNDING:
        return outer
    words = {word for found in NAMES.findall(attributes) for word in re.split(r"[^a-z]+", "".join(found).lower())}
    if name in SURROUNDING or name == "header" and outer <= 0 or words & SURROUNDING_NAMES and not words & {"has", "no", "with"}:
        return IN_SURROUNDING
    if name == "form":
        return IN_SURROUNDING if outer > 0 else IN_FORM
    return IN_MAIN if name == "article" or words & MAIN_NAMES else outer


def text_says(text: str, linked: int) -> int:
    """What a block's own text says, ``linked`` characters of which are links."""
    if 2 * linked > len(text):
        return MOSTLY_LINKS
    if len(text) - linked >= LONG_CHARACTERS:
        return LONG_TEXT
    return LEGAL_LINE if LEGAL.search(text) else SHORT_TEXT


class Page:
    """Reads a page's tags in order and collects its blocks of text.

    Unclosed, misplaced and cut off tags are read much like browsers do.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.stack = [Element("", 0)]
        self.open: dict[str, int] = {}
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False
        at = 0
        while token := TOKEN.search(html, at):
            self.text(html[at : token.start()])
            at = token.end()
            if token["name"]:
                name = token["name"].lower()
                if name in RAW and not token["end"]:
                    at = RAW[name].search(html, at).end()
                else:
                    self.tag(name, bool(token["end"]), token["attributes"])
        self.text(html[at:])
        self.end_block()

    def text(self, raw: str) -> None:
        if raw and self.stack[-1].says is not None:
            self.parts.append(unescape(raw))
            self.linked += len(self.parts[-1].strip()) if self.in_link else 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            element = self.stack[-1]
            before = element.latest if element.latest >= 0 or len(self.stack) == 1 else self.stack[-2].latest
            element.own = element.latest = len(self.blocks)
            self.blocks.append(Block(text, (element.says or 0) + text_says(text, self.linked), before))
        self.parts.clear()
        self.linked = 0

    def start(self, name: str, says: int | None) -> None:
        self.stack.append(Element(name, says))
        self.open[name] = self.open.get(name, 0) + 1

    def end(self) -> str:
        element = self.stack.pop()
        self.open[element.name] -= 1
        if element.own >= 0:
            self.stack[-1].latest = element.own
        return element.name

    def tag(self, name: str, ends: bool, attributes: str) -> None:
        if name in LINES:
            self.text(" ")
        elif name == "a":
            self.in_link = not ends
        elif ends and self.open.get(name):
            if name in BLOCKS and self.stack[-1].says is not None:
                self.end_block()
            while self.end() != name:
                pass
        elif name in SILENT and not ends and not attributes.endswith("/"):
            self.start(name, None)
        elif name == "body" and self.open.get("head"):
            while self.end() != "head":
                pass
        elif name in BLOCKS and not ends:
            outer = self.stack[-1].says
            if outer is None:
                self.start(name, None)
                return
            self.end_block()
            while self.stack[-1].name == "p" or self.stack[-1].name == name in ("li", "dt", "dd", "tr"):
                self.end()
            self.start(name, element_says(name, attributes, self.stack[-1].says or 0))


def main_side(says: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which blocks are main text: those on the source's side of a minimum cut.

    Blocks that speak for main text are joined to the source, others to the
    sink, both with what they say as capacity; ``ties`` are ``(block, block,
    cost of parting them)``.  Each pass finds the shortest ways on which more
    can flow and fills them.  What can still be reached in the end is main text.
    """
    leaving: list[list[int]] = [[] for _ in says]
    to, room = [], []
    for a, b, cost in ties:
        leaving[a].append(len(to))
        leaving[b].append(len(to) + 1)
        to += [b, a]
        room += [cost, cost]
    left = list(says)
    while True:
        sources = [i for i, amount in enumerate(left) if amount > 0]
        steps = [-1] * len(says)
        for i in sources:
            steps[i] = 0
        waiting, arrived = deque(sources), False
        while waiting:
            at = waiting.popleft()
            arrived = arrived or left[at] < 0
            for way in leaving[at]:
                if room[way] and steps[to[way]] < 0:
                    steps[to[way]] = steps[at] + 1
                    waiting.append(to[way])
        if not arrived:
            return [count >= 0 for count in steps]
        tried = [0] * len(says)
        for source in sources:
            path: list[int] = []
            at = source
            while left[source]:
                if left[at] < 0:
                    amount = min(left[source], -left[at], *[room[way] for way in path])
                    left[source] -= amount
                    left[at] += amount
                    for way in path:
                        room[way] -= amount
                        room[way ^ 1] += amount
                    path, at = [], source
                elif tried[at] < len(leaving[at]):
                    way = leaving[at][tried[at]]
                    if room[way] and steps[to[way]] == steps[at] + 1:
                        path.append(way)
                        at = to[way]
                    else:
                        tried[at] += 1
                elif path:
                    at = to[path.pop() ^ 1]
                    tried[at] += 1
                else:
                    break


def main_text(html: str) -> str:
    """The blocks of main text of a page, one per line."""
    blocks = Page(html).blocks
    ties = [(i - 1, i, NEXT_ON_PAGE) for i in range(1, len(blocks))]
    ties += [(block.before, i, NEXT_IN_ELEMENT) for i, block in enumerate(blocks) if block.before >= 0]
    return "\n".join(block.text for block, kept in zip(blocks, main_side([b.says for b in blocks], ties)) if kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(value.as_py() or "") for value in batch.column(2)], pa.string())
        yield pa.record_batch([batch.column(0), batch.column(1), texts], names=["key", "url", "text"])


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(key, url, text, n_chars)``: the article of each page without menus, adverts, comments and other surroundings.

    A page is read as blocks of text.  Tags, class names, links and length say
    how likely each block is main text; neighbours on the page and in the
    document tree tend to belong together.  A minimum cut weighs both.  White
    space within a block becomes one space, and each block is one line.

    A null or empty page, or one without main text, has an empty text.  Pages
    of any length are read whole, in time and memory that grow with their
    length.  Repeated rows give repeated results.  Each page stays in its task.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).cast("string").alias("html"))
    types = [rows.schema[name].dataType.simpleString() for name in ("key", "url")]
    return rows.mapInArrow(_extract, f"key {types[0]}, url {types[1]}, text string").select(
        F.col("key").alias(key), F.col("url").alias(url), "text", F.char_length("text").cast("long").alias("n_chars"))
