"""Extract the main text of web pages.

A page becomes a flat list of text blocks.  A decision tree says which of them are main text, from the number of
words and the share of linked words of a block and of the blocks before and after it, and from what the page's elements
tell: whether the block is in an article, or in a part that is named as something else.

The tree is learned from a small table of labelled blocks, ``LABELLED_BLOCKS`` or one of your own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that are part of the text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style title template noscript svg math iframe object audio video canvas".split())
#: Elements, and words in classes, ids and roles, for the main text.
ARTICLE = frozenset("article main content post entry story".split())
#: The same for everything else.
ASIDE = frozenset("ad ads advert adverts advertisement advertising adsense aside banner breadcrumb breadcrumbs button comment comments "
                  "complementary consent cookie cookies copyright dialog disqus footer form gdpr login menu modal nav navbar navigation "
                  "newsletter notice notices pager pagination popup promo promoted promotion recommended related replies reply "
                  "respond search select share sharing sidebar signup social sponsor sponsored subscribe textarea toolbar widget".split())
#: Heads belong to the article if they are in one.
HEAD = frozenset("header masthead".split())
#: Words that tell that an element is laid out around a part and is not that part.
AROUND = frozenset("has with no without layout wrapper container page site".split())

_CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                      "header hr main menu nav ol p pre section table ul".split())
_CLOSES_ITSELF = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Blocks of invented pages: the elements around a block, its words, its linked words and whether it is main text.
LABELLED_BLOCKS = """
nav/ul/li 1 1 no
nav/ul/li 2 2 no
div.ad 9 0 no
article/h1 8 0 yes
article/p 70 0 yes
article/p 2 0 yes
article/p 1 0 yes
article/p 45 3 yes
article/div.ad 12 0 no
article/p 30 0 yes
article/ul/li 4 4 yes
article/p 3 0 yes
footer 14 0 no

header/h2 3 3 no
div.cookie-notice/p 25 1 no
main/h1 5 0 yes
main/p 3 0 yes
main/p 90 0 yes
main/section.comments/h2 1 0 no
main/section.comments/p 40 0 no
main/section.comments/p 4 0 no
aside/p 35 5 no
footer/p 6 6 no

div.menu/p 5 5 no
div#content/h1 7 0 yes
div#content/p 60 1 yes
div#content/p 6 0 yes
div#content/form/p 8 0 no
div#content/p 80 0 yes
div.sidebar/p 50 0 no
div.sidebar/ul/li 6 6 no
div.footer/p 20 2 no

p 3 3 no
p 4 4 no
h1 6 0 yes
p 55 0 yes
p 40 2 yes
p 5 0 yes
p 65 0 yes
p 12 0 yes
p 48 0 yes
p 6 5 no
p 5 5 no

div 2 2 no
div 3 3 no
h1 9 0 yes
div 18 0 yes
div 25 0 yes
div 4 0 yes
div 33 1 yes
div 3 3 no
div 2 2 no

td 2 2 no
td 4 3 no
td 120 4 yes
td 7 7 no
td 3 3 no

ul/li 3 3 no
ul/li 4 4 no
p 2 0 no
ul/li 5 5 no
ul/li 3 3 no
p 4 0 no
ul/li 2 2 no

header/p 15 0 no
p 30 0 no
article/h1 4 0 yes
article/p 1 0 yes
article/p 2 2 yes
article/aside/p 25 0 no
article/p 22 0 yes
p 28 0 no
h2 3 0 no
p 6 0 no

h1 3 0 yes
p 9 0 yes
p 14 0 yes
p 8 0 yes
footer/p 5 0 no

div.banner/p 10 0 no
h2 5 0 yes
p 100 12 yes
p 7 0 yes
p 35 0 yes
div.comments/p 60 0 no
div.comments/p 45 0 no

div 11 0 no
div 30 0 no
main/h1 7 0 yes
main/p 50 0 yes
main/p 3 0 yes
div 40 0 no
div 9 0 no
p 21 0 no

div 5 0 no
div 16 0 no
div#content/p 12 0 yes
div#content/p 44 0 yes
p 25 0 no
p 37 0 no

h1 4 0 yes
p 20 0 yes
div.newsletter/p 16 0 no
p 2 0 yes
p 31 0 yes
nav/p 7 7 no
"""


class Block(NamedTuple):
    """A stretch of text without block elements in it."""

    text: str
    words: int
    linked: int
    in_article: bool
    in_aside: bool
    heading: bool


@lru_cache(maxsize=4096)
def element_parts(tag: str, names: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element holds an article, or something else than the main text."""
    words = {tag}
    if tag not in ("html", "body"):
        named = {w.lower() for w in _WORD.findall(names)}
        words |= set() if named & AROUND else named
    aside = bool(words & ASIDE) or (not in_article and bool(words & HEAD))
    return not aside and bool(words & ARTICLE), aside


class _Blocks(HTMLParser):
    """Cuts a page into blocks; elements that were left open end with those around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]  # tag, in article, in aside, hidden
        self.counts: dict[str, int] = {}
        self.parts: list[str] = []
        self.link_parts: list[str] = []
        self.in_link = False

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            tag, in_article, in_aside, _ = self.open[-1]
            self.blocks.append(Block(" ".join(words), len(words), min(len(words), len("".join(self.link_parts).split())),
                                     in_article, in_aside, tag in ("h1", "h2", "h3", "h4", "h5", "h6")))
        self.parts, self.link_parts = [], []

    def leave(self, tags: str, stop: tuple[str, ...] = ()) -> None:
        """End the innermost open element with one of these tags and all inside it."""
        tags = tags.split()
        if any(self.counts.get(t) for t in tags):
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] in tags:
                    for tag, *_ in self.open[k:]:
                        self.counts[tag] -= 1
                    del self.open[k:]
                    return
                if self.open[k][0] in stop:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        if tag in INLINE:
            return
        if tag in ("br", "input"):
            self.parts.append(" ")
            return
        if tag not in HIDDEN:
            self.end_block()
            if tag in _CLOSES_P:
                self.leave("p", ("td", "th", "li", "div", "button"))
            elif tag in _CLOSES_ITSELF:
                self.leave(_CLOSES_ITSELF[tag], ("ul", "ol", "dl", "table", "select"))
            self.in_link = False
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        _, in_article, in_aside, hidden = self.open[-1]
        article, aside = element_parts(tag, names, in_article)
        self.open.append((tag, in_article or article, in_aside or aside, hidden or tag in HIDDEN))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN:
            self.leave(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in INLINE and tag not in VOID:
            if tag not in HIDDEN:
                self.end_block()
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.parts.append(data)
            if self.in_link:
                self.link_parts.append(data)


def text_blocks(html: str) -> list[Block]:
    """The blocks of a page in their order."""
    comment = html.rfind("<!--")
    if comment >= 0 and "-->" not in html[comment:] and "</script" not in html[comment:]:
        html = html[:comment]  # a comment that never ends
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    return page.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row for each block of one page."""
    size = np.array([(b.words, b.linked / b.words) for b in blocks], dtype=np.float32).reshape(-1, 2)
    around = np.zeros((len(blocks) + 2, 2), dtype=np.float32)
    around[1:-1] = size
    told = np.array([(b.in_article, b.in_aside, b.heading) for b in blocks], dtype=np.float32).reshape(-1, 3)
    has_article = np.full((len(blocks), 1), any(b.in_article and not b.in_aside for b in blocks), dtype=np.float32)
    return np.hstack([size, around[:-2], around[2:], told, has_article])


class Tree(NamedTuple):
    """Node k asks if ``feature`` is above ``cut`` and goes on at ``no`` or ``yes``; a leaf (feature -1) has its answer in ``yes``."""

    feature: np.ndarray
    cut: np.ndarray
    no: np.ndarray
    yes: np.ndarray


def fit_tree(x: np.ndarray, wanted: np.ndarray, least: int = 2) -> Tree:
    """Split by the purest halves until a node is pure or no split leaves ``least`` rows on both sides."""
    nodes: list[list[float]] = []

    def impurity(yes: np.ndarray, n: np.ndarray) -> np.ndarray:
        return yes * (n - yes) / n

    def grow(rows: np.ndarray) -> int:
        at, answer = len(nodes), wanted[rows]
        nodes.append([-1, 0, 0, float(2 * answer.sum() > len(rows))])
        best = None
        if 0 < answer.sum() < len(rows):
            for k in range(x.shape[1]):
                order = np.argsort(x[rows, k], kind="stable")
                values, yes = x[rows, k][order], np.cumsum(answer[order])
                n = np.arange(1, len(rows))
                cost = impurity(yes[:-1], n) + impurity(yes[-1] - yes[:-1], len(rows) - n)
                cost[(np.diff(values) == 0) | (n < least) | (len(rows) - n < least)] = np.inf
                i = int(np.argmin(cost))
                if np.isfinite(cost[i]) and (best is None or cost[i] < best[0] - 1e-9):
                    best = (cost[i], k, (values[i] + values[i + 1]) / 2)
        if best is not None and best[0] < impurity(answer.sum(), len(rows)) - 1e-9:
            above = x[rows, best[1]] > best[2]
            nodes[at] = [best[1], best[2], grow(rows[~above]), grow(rows[above])]
        return at

    grow(np.arange(len(x)))
    feature, cut, no, yes = np.array(nodes, dtype=np.float64).T
    return Tree(feature.astype(np.int64), cut, no.astype(np.int64), yes.astype(np.int64))


def tree_answers(tree: Tree, x: np.ndarray) -> np.ndarray:
    """Whether each row is main text."""
    at = np.zeros(len(x), dtype=np.int64)
    while (tree.feature[at] >= 0).any():
        inner = np.flatnonzero(tree.feature[at] >= 0)
        node = at[inner]
        at[inner] = np.where(x[inner, tree.feature[node]] > tree.cut[node], tree.yes[node], tree.no[node])
    return tree.yes[at] > 0


def train_page_model(labelled: str = LABELLED_BLOCKS) -> Tree:
    """Learn which blocks are main text from a table like ``LABELLED_BLOCKS``; an empty line ends a page."""
    features, wanted = [], []
    for page in labelled.strip().split("\n\n"):
        blocks = []
        for path, words, linked, kept in map(str.split, page.splitlines()):
            in_article = in_aside = False
            for tag, names in re.findall(r"(\w+)([.#][^/]*)?", path):
                article, aside = element_parts(tag, names, in_article)
                in_article, in_aside = in_article or article, in_aside or aside
            blocks.append(Block("", int(words), int(linked), in_article, in_aside, tag[0] == "h" and tag[1:].isdigit()))
            wanted.append(kept == "yes")
        features.append(block_features(blocks))
    return fit_tree(np.concatenate(features), np.array(wanted, dtype=np.int64))


def main_texts(pages: Iterable[str | None], tree: Tree) -> list[str]:
    """The main text of every page: its blocks joined by one space, each with single spaces."""
    found = [text_blocks(page or "") for page in pages]
    if not any(found):
        return [""] * len(found)
    kept = iter(tree_answers(tree, np.concatenate([block_features(blocks) for blocks in found])).tolist())
    return [" ".join([b.text for b in blocks if next(kept)]) for blocks in found]


def main_text(html: Column | str, tree: Tree) -> Column:
    """The main text of a page; empty if there is none, or if the page is null."""
    kept = tree

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        found: list[str] = []
        for first in range(0, len(pages), 64):
            found += main_texts(pages.slice(first, 64).to_pylist(), kept)
        return pa.array(found, pa.string())

    return extract(html)
