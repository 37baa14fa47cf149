"""Extract the main text of web pages with a graphical model over the DOM tree.

Every block element is a node that belongs to the article or not. Its tag, its
class and id words, its text and its links speak for one or the other, and so
does its parent. Messages passed up and down the tree (sum-product) give each
node's exact marginal; the text of nodes above one half is kept. The weights
are learned by gradient ascent from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata import session
from strata.llm.labelled_pages import labelled_pages
from strata.sources.tables import read_table

#: Elements without text of their own for a reader.
UNSEEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "option", "button", "textarea", "canvas", "audio", "video", "map"}
#: Elements that may stand in a page's head; any other one ends it.
IN_HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr", "br"}
#: Elements inside a line of text; all others are blocks.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "nobr", "q", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "ruby", "rt", "rp"}
#: Open elements that a new one of these closes, up to the nearest one that holds them.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_WIDTH = 1 << 16
#: A word of a class or id, also one that begins with a capital inside a name.
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Page(HTMLParser):
    """A page's block elements in page order and the pieces of text in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.names, self.truth = [-1], ["root"], [""], [0]
        self.words, self.linked = [0], [0]
        self.texts: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = [("root", 0)]  # elements with the block that they are or stand in
        self.unseen = self.links = 0
        last = html.rfind("<")
        # A tag that the page breaks off in is no text.
        cut = last > html.rfind(">") and re.match(r"</?[a-zA-Z!?]", html[last: last + 3])
        self.feed(html[:last] if cut else html)
        self.close()

    def _close(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if self.unseen and (tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD):
            self.handle_endtag("head")
        if tag in VOID:
            if tag in ("br", "hr") and self.texts:
                self.texts[-1][1].append(" ")
            return
        if tag not in INLINE:
            closes = CLOSES.get(tag, ())
            for depth in range(len(self.open) - 1, 0, -1):
                above = self.open[depth][0]
                if above == "p" or above in closes:
                    self._close(depth)
                    if above == "p" and closes:
                        continue
                    break
                if above not in INLINE and above not in closes:
                    break
        block = self.open[-1][1]
        if tag not in INLINE and not self.unseen and tag not in UNSEEN:
            named = dict(attrs)
            self.truth.append(1 if "main" in named else 0 if "other" in named else self.truth[block])
            self.parent.append(block)
            block = len(self.tags)
            self.tags.append(tag)
            self.names.append(" ".join(filter(None, (named.get("class"), named.get("id"), named.get("role")))))
            self.words.append(0)
            self.linked.append(0)
        self.open.append((tag, block))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                return self._close(depth)

    def handle_data(self, data):
        if self.unseen and self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if self.unseen:
            return
        block = self.open[-1][1]
        if self.texts and self.texts[-1][0] == block:
            self.texts[-1][1].append(data)
        else:
            self.texts.append((block, [data]))
        n = data.count(" ") + 1 if data.strip() else 0
        self.words[block] += n
        self.linked[block] += n if self.links else 0

    def features(self) -> list[list[int]]:
        """The numbers of the features that each node has."""
        words, linked = self.words[:], self.linked[:]
        for i in range(len(words) - 1, 0, -1):
            words[self.parent[i]] += words[i]
            linked[self.parent[i]] += linked[i]
        out = []
        for i, tag in enumerate(self.tags):
            own = [_number(f"tag {tag}"), _number(f"own {min(4, self.words[i].bit_length())}"),
                   _number(f"links {4 * linked[i] // max(1, words[i])} {words[i] > 0}")]
            own += [_number(f"name {w}") for w in {w.lower() for w in _NAME_WORD.findall(self.names[i])}]
            out.append(own)
        return out


@lru_cache(1 << 16)
def _number(feature: str) -> int:
    """A feature's number: known tags and names seldom share one."""
    value = 2166136261
    for byte in feature.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 15) % _WIDTH


def marginals(parent: list[int], odds: list[float], pair: tuple[float, ...]) -> tuple[list[float], list[tuple[float, ...]]]:
    """Each node's likelihood of being content, and for each child that of the four labels with its parent.

    `odds` are the nodes' own log odds, `pair` the log potentials of (parent,
    child) labels 00, 01, 10, 11. Parents stand before their children.
    """
    e00, e01, e10, e11 = map(math.exp, pair)
    n = len(parent)
    own = [math.exp(max(-30.0, min(30.0, x))) for x in odds]
    inside, up = own[:], [1.0] * n  # ratios of content to other
    for i in range(n - 1, 0, -1):
        x = inside[i]
        up[i] = (e10 + e11 * x) / (e00 + e01 * x)
        inside[parent[i]] = min(1e200, max(1e-200, inside[parent[i]] * up[i]))
    full, pairs = inside[:], [(0.0,) * 4] * n
    for i in range(1, n):
        above = full[parent[i]] / up[i]  # what the parent has heard from all others
        a, b, c, d = e00, e01 * inside[i], e10 * above, e11 * above * inside[i]
        total = a + b + c + d
        pairs[i] = (a / total, b / total, c / total, d / total)
        full[i] = min(1e200, max(1e-200, (b + d) / (a + c)))
    return [x / (1 + x) for x in full], pairs


def train(pages: list[str], rounds: int = 60) -> tuple[np.ndarray, tuple[float, ...]]:
    """Weights of the features and of the labels of parent and child, from pages with labelled elements."""
    weights, pair = np.zeros(_WIDTH), np.zeros(4)
    seen, pair_seen = np.full(_WIDTH, 1e-6), np.full(4, 1e-6)  # squared steps so far: rare features take steps as long as frequent ones
    known = [(p.parent, p.truth, p.features()) for p in map(Page, pages)]
    for _ in range(rounds):
        step, pair_step = -0.02 * weights, np.zeros(4)
        for parent, truth, features in known:
            likely, pairs = marginals(parent, [float(weights[f].sum()) for f in features], tuple(pair))
            for i, f in enumerate(features):
                step[f] += truth[i] - likely[i]
                if i:
                    pair_step -= pairs[i]
                    pair_step[2 * truth[parent[i]] + truth[i]] += 1
        seen += step**2
        pair_seen += pair_step**2
        weights += 0.7 * step / np.sqrt(seen)
        pair += 0.7 * pair_step / np.sqrt(pair_seen)
    return weights, tuple(pair)


def main_text(html: str | None, model: tuple[np.ndarray, tuple[float, ...]]) -> str:
    """The page's article: white space inside a block is one space, as is the border of two blocks."""
    page = Page(html or "")
    weights, pair = model
    likely, _ = marginals(page.parent, [float(weights[f].sum()) for f in page.features()], pair)
    return " ".join(" ".join("".join(parts) for block, parts in page.texts if likely[block] > 0.5).split())


def extract(pages: DataFrame, model: tuple[np.ndarray, tuple[float, ...]] | None = None) -> DataFrame:
    """The main text of pages (page_id, url, html): page_id, url, text, n_chars. A null page has an empty text."""
    spark = pages.sparkSession
    shared = spark.sparkContext.broadcast(model or train(labelled_pages()))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 64):
                some = batch.slice(low, 64)
                found = [main_text(html, shared.value) for html in some.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column("page_id"), some.column("url"), pa.array(found, pa.string()),
                                                  pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    spread = pages.select("page_id", "url", "html").repartition(session.python_partitions(spark))
    return spread.mapInArrow(texts, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every landed page."""
    return extract(read_table(spark, root, "pages"))
