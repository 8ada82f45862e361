"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text. A naive Bayes classifier prices each block as
content and as boilerplate from its length, links, marks and enclosing elements.
These prices tie the blocks to the two ends of a flow network; neighbouring
blocks, and blocks close together in the document tree, are tied to each other,
so that a doubtful block goes with its surroundings. The minimum cut gives the
cheapest division of the whole page.

The classifier learns from pages that mark their parts with elements such as
``article`` and ``nav``, on top of counts that stand for common class names.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.common import read

# Elements that never hold an article's text.
SKIPPED = {"script", "style", "template", "noscript", "head", "title", "form", "button", "select", "textarea", "iframe", "svg", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements inside a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTENT, BOILERPLATE = {"article", "main"}, {"nav", "footer", "aside", "header", "menu", "dialog"}
# Elements that a page's head may hold.
HEAD = {"head", "title", "meta", "link", "base", "style", "script", "noscript", "template"}
# Class names, ids and roles that mark boilerplate.
BOILERPLATE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
TIE = 1.5  # price of parting two neighbours under one parent


class Place(NamedTuple):
    """A block-level element and what it takes over from those around it."""

    number: int
    parent: int
    depth: int
    marks: frozenset[str]  # what the classifier sees of all elements around a block
    side: str | None  # the side that the innermost marked element puts a block on


class Block(NamedTuple):
    text: str
    place: Place
    links: float  # share of the text that is in links
    shared: int  # how many elements hold both this block and the one before


def kind_of(name: str) -> str:
    """The last word of a compound name, what it is: ``footer`` for ``site-footer``; the whole of ``has-sidebar``."""
    first, *rest = re.split("[-_]+", name)
    return name if first in ("has", "with", "no", "without", "is") or not rest else rest[-1]


def placed(number: int, around: Place, tag: str, names: set[str]) -> Place:
    """The place inside element ``tag`` with these class names, ids and roles."""
    framed = tag in BOILERPLATE or bool(names & BOILERPLATE_NAMES)
    marks = {f"in {tag}"} if tag in CONTENT | BOILERPLATE else set()
    marks |= {"named boilerplate"} if names & BOILERPLATE_NAMES else set()
    marks |= {"named content"} if names & CONTENT_NAMES else set()
    side = "boilerplate" if framed else "content" if tag in CONTENT else around.side
    return Place(number, around.number, around.depth + 1, around.marks | marks if marks else around.marks, side)


class Blocks(HTMLParser):
    """Collects the text blocks of a page; work and memory grow with the page, however deep it nests."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Place]] = []
        self.inside: Counter[str] = Counter()  # open elements by name
        self.place = Place(0, 0, 0, frozenset(), None)
        self.outermost, self.shared, self.count = self.place, 0, 0
        self.found, self.text, self.linked, self.skipped = [], [], 0, 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append(Block(text, self.place, self.linked / len(text), self.shared))
            self.shared = self.place.depth
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in HEAD:  # anything else ends the head, whether it was closed or not
            self.drop("head", set())
        if tag not in INLINE:
            self.end_block()
            if tag == "p" or tag == "li":  # the next one ends the one before
                self.drop(tag, {"ul", "ol", "div", "article", "section", "td"})
        if tag not in VOID:
            if tag not in INLINE:
                self.count += 1
                names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")) if tag not in ("html", "body") else ""
                self.place = placed(self.count, self.place, tag, {n for name in names.lower().split() for n in (name, kind_of(name))})
            self.open.append((tag, self.place))
            self.inside[tag] += 1
            self.skipped += tag in SKIPPED

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def drop(self, tag: str, until: set[str]) -> None:
        """Close the innermost element of this name with all it holds, unless one of ``until`` stands between."""
        if not self.inside[tag]:
            return
        keep = len(self.open) - 1
        while self.open[keep][0] != tag:
            if self.open[keep][0] in until:
                return
            keep -= 1
        for closed, _ in self.open[keep:]:
            self.inside[closed] -= 1
            self.skipped -= closed in SKIPPED
        del self.open[keep:]
        self.place = self.open[-1][1] if self.open else self.outermost
        self.shared = min(self.shared, self.place.depth)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.drop(tag, set())

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            if self.inside["a"]:
                self.linked += len(data.strip())


def traits(block: Block) -> list[str]:
    """What the classifier sees of a block."""
    stops = min(len(re.findall(r"[.!?]", block.text)), 3)
    return [f"length {min(len(block.text) // 40, 5)}", f"links {round(block.links * 4)}", f"stops {stops}", *sorted(block.place.marks)]


def learn(pages: DataFrame, sample: int = 2000) -> dict[str, float]:
    """Evidence for content, in natural logarithms, of every trait.

    Learns from at most ``sample`` pages, those with the smallest hash of their id.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = Counter((t, side) for html in frame["html"] for b in Blocks(html or "").found if (side := b.place.side) for t in traits(b))
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["trait", "side", "n"]).astype({"n": "int64"})

    ids = pages.where("page_id IS NOT NULL").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    # Only the chosen pages leave their tasks; of pages that share an id, one is taken.
    chosen = pages.join(F.broadcast(ids), "page_id", "left_semi").groupBy("page_id").agg(F.min("html").alias("html")).select("html")
    rows = chosen.mapInPandas(count, "trait string, side string, n long").groupBy("trait", "side").agg(F.sum("n").alias("n")).collect()
    n = defaultdict(lambda: 1.0)
    for r in rows:
        n[r["trait"], r["side"]] += r["n"]
    # What the marks mean holds also where the sample has few of them.
    for t in [f"in {x}" for x in BOILERPLATE] + ["named boilerplate"]:
        n[t, "boilerplate"] += 1000
    for t in [f"in {x}" for x in CONTENT] + ["named content"]:
        n[t, "content"] += 100
    sides = {s: 1 + sum(r["n"] for r in rows if r["side"] == s and r["trait"].startswith("length")) for s in ("content", "boilerplate")}
    known = {t for t, _ in list(n)}
    strong = {t for t in known if t.startswith(("in ", "named "))}
    limit = {t: 12.0 if t in strong else 1.5 for t in known}
    raw = {t: math.log(n[t, "content"] / sides["content"]) - math.log(n[t, "boilerplate"] / sides["boilerplate"]) for t in known}
    out = {t: max(-limit[t], min(limit[t], v)) for t, v in raw.items()}
    # An inner mark outweighs the article around it: comments and notices may stand inside one.
    for t in strong:
        out[t] = min(out[t], -8.0) if t[3:] in BOILERPLATE or t == "named boilerplate" else min(max(out[t], 2.0), 4.0)
    return out


def cut(gains: list[float], ties: dict[int, dict[int, float]]) -> set[int]:
    """Nodes on the content side of a minimum cut.

    ``gains`` are prices as boilerplate less prices as content. Flow is sent from
    nodes with a positive gain to ones with a negative gain along the shortest
    open way; what a positive node still reaches when no way is left is content.
    """
    gains, content = list(gains), set()
    for start in range(len(gains)):
        while gains[start] > 1e-9 and start not in content:
            came, queue, goal = {start: start}, deque([start]), None
            while queue and goal is None:
                x = queue.popleft()
                for y, room in ties[x].items():
                    if room > 1e-9 and y not in came:
                        came[y] = x
                        if gains[y] < -1e-9:
                            goal = y
                            break
                        queue.append(y)
            if goal is None:
                content.update(came)
                break
            way = [goal]
            while way[-1] != start:
                way.append(came[way[-1]])
            flow = min(gains[start], -gains[goal], *(ties[b][a] for a, b in zip(way, way[1:])))
            gains[start] -= flow
            gains[goal] += flow
            for a, b in zip(way, way[1:]):
                ties[b][a] -= flow
                ties[a][b] += flow
    return content


def main_text(html: str | None, evidence: dict[str, float]) -> str:
    """The page's content blocks in order, joined by line feeds; empty if there are none."""
    blocks = Blocks(html or "").found
    gains = [sum(evidence.get(t, 0.0) for t in traits(b)) for b in blocks]
    ties: dict[int, dict[int, float]] = defaultdict(dict)
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            deeper = max(block.place.depth, blocks[i - 1].place.depth, 1)
            ties[i][i - 1] = ties[i - 1][i] = TIE * block.shared / deeper
        parent = block.place.parent
        if parent in last and last[parent] != i - 1:
            ties[i][last[parent]] = ties[last[parent]][i] = TIE / 2
        last[parent] = i
    return "\n".join(blocks[i].text for i in sorted(cut(gains, ties)))


def extract(pages: DataFrame, evidence: dict[str, float]) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row; null and empty pages have an empty text."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = [main_text(h, evidence) for h in frame["html"]]
            yield frame[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text])

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_root: str) -> DataFrame:
    """Main text of every page of the corpus."""
    pages = read(spark, data_root, "pages")
    return extract(pages, learn(pages))
