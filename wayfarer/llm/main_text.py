"""Main text of web pages, chosen by boosted trees over the elements of the page.

Every element gets features of its tag, attribute words, depth, subtree (text, links, density) and
siblings. The trees give the log odds that it belongs to the article. Decoding then picks the best
set of elements in which no element is kept without its parent, so choices never contradict.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from wayfarer.llm.boosting import BoostedTrees, fit_boosted_trees
from wayfarer.llm.page_layouts import training_pages

ELEMENTS_AT_ONCE = 20_000  # whose features are held in memory together
VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head title script style noscript template svg iframe object canvas select textarea".split())
IN_HEAD = set("html base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
TAGS = "p h1 h2 h3 li a article main section div nav header footer aside form button table td blockquote ul ol b span label".split()
WORD = re.compile(r"[a-z]+")


@dataclass
class Element:
    tag: str
    parent: int
    words: frozenset[str]
    main: bool = False
    children: int = 0
    tags: int = 1  # elements of the subtree
    chars: int = 0
    linked: int = 0  # characters inside links
    stops: int = 0  # sentence marks


@dataclass
class Page(HTMLParser):
    """Elements in page order (a parent before its children) and the pieces of visible text."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1, frozenset())])
    pieces: list[tuple[int, int, str]] = field(default_factory=list)  # element, block, text

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open, self.block, self.hidden = [0], 0, 0
        self.tags_open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in VOID or tag in ("html", "body"):
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.block += 1
            elif any(k == "data-main" for k, _ in attrs):
                self.elements[0].main = True
            return
        if tag not in INLINE:
            self.block += 1
            self._close(CLOSES.get(tag, {"p"}), {"ul", "ol", "table", "dl", "div", "article", "section", "blockquote"})
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")).lower()
        self.elements.append(Element(tag, self.open[-1], frozenset(WORD.findall(names)), any(k == "data-main" for k, _ in attrs)))
        self.open.append(len(self.elements) - 1)
        self.hidden += tag in HIDDEN
        self.tags_open[tag] += 1

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Closes the innermost open element of ``tags`` unless one of ``within`` lies between."""
        if not any(self.tags_open[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[depth]].tag
            if tag in tags:
                for e in self.open[depth:]:
                    self.hidden -= self.elements[e].tag in HIDDEN
                    self.tags_open[self.elements[e].tag] -= 1
                del self.open[depth:]
                return
            if tag in within:
                return

    def _end_head(self) -> None:
        """The end tag of a head is optional: whatever cannot stand in it ends it."""
        if self.hidden:
            self._close({"head"}, HIDDEN - {"head"})

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag not in VOID:
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.elements[self.open[-1]].tag == "head" and data.strip():
            self._end_head()
        if not self.hidden:
            self.pieces.append((self.open[-1], self.block, data))


def read_page(html: str) -> Page:
    page = Page()
    page.feed(html)
    page.close()
    elements = page.elements
    for at, _, text in page.pieces:
        e = elements[at]
        e.chars += len(text)
        e.stops += text.count(".") + text.count(",")
    for e in reversed(elements[1:]):
        if e.tag == "a":
            e.linked = e.chars
        up = elements[e.parent]
        up.children += 1
        up.tags += e.tags
        up.chars += e.chars
        up.linked += e.linked
        up.stops += e.stops
    return page


@dataclass
class MainTextModel:
    words: list[str]
    trees: BoostedTrees | None = None

    def features(self, page: Page) -> np.ndarray:
        """Binned features of every element. Attribute words and tags count for all elements inside."""
        elements = page.elements
        n, known = len(elements), {w: i for i, w in enumerate(self.words)}
        tags = {t: i for i, t in enumerate(TAGS)}
        out = np.zeros((n, 12 + 2 * len(TAGS) + len(known)), np.uint8)
        place = [0] * n
        for i, e in enumerate(elements):
            row = out[i]
            if e.parent >= 0:
                up = elements[e.parent]
                row[12 + len(TAGS) :] = out[e.parent, 12 + len(TAGS) :]
                place[e.parent] += 1
                row[0] = min(15, out[e.parent, 0] + 1)
                row[1] = 15 * place[e.parent] // (up.children + 1)
                row[2] = 15 * e.chars // max(up.chars, 1)
                row[3] = min(15, up.children)
                row[4] = 15 * up.linked // max(up.chars, 1)
                row[5] = min(15, up.chars.bit_length())
            row[6] = min(15, e.chars.bit_length())
            row[7] = 15 * e.linked // max(e.chars, 1)
            row[8] = min(15, (e.chars // e.tags).bit_length())
            row[9] = min(15, e.children)
            row[10] = min(15, 200 * e.stops // max(e.chars, 1))
            row[11] = min(15, e.tags.bit_length())
            if e.tag in tags:
                row[12 + tags[e.tag]] = row[12 + len(TAGS) + tags[e.tag]] = 1
            for word in e.words:
                if word in known:
                    row[12 + 2 * len(TAGS) + known[word]] = 1
        return out

    def kept(self, page: Page, log_odds: np.ndarray) -> list[bool]:
        """The set of elements with the highest sum of log odds in which every parent is kept too."""
        gain = log_odds.tolist()
        for i in range(len(gain) - 1, 0, -1):
            if gain[i] > 0:
                gain[page.elements[i].parent] += gain[i]
        keep = [True] * len(gain)
        for i in range(1, len(gain)):
            keep[i] = gain[i] > 0 and keep[page.elements[i].parent]
        return keep

    def extract(self, pages: list[Page]) -> list[str]:
        if not pages:
            return []
        sizes = np.cumsum([len(p.elements) for p in pages])[:-1]
        scores = np.split(self.trees.log_odds(np.concatenate([self.features(p) for p in pages])), sizes)
        out = []
        for page, score in zip(pages, scores):
            keep = self.kept(page, score)
            blocks: dict[int, list[str]] = {}
            for at, block, text in page.pieces:
                if keep[at]:
                    blocks.setdefault(block, []).append(text)
            lines = (" ".join("".join(parts).split()) for parts in blocks.values())
            out.append("\n".join(line for line in lines if line))
        return out


def fit_main_text(pages: int = 150, words: int = 120) -> MainTextModel:
    """Trains on laid-out pages whose article is known; ``words`` bounds the attribute words used."""
    read = [read_page(html) for html in training_pages(pages)]
    counts = Counter(w for p in read for e in p.elements for w in e.words)
    model = MainTextModel([w for w, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:words]])
    has_text = [(e.chars > 0) for p in read for e in p.elements]
    labels = np.array([e.main for p in read for e in p.elements], float)[has_text]
    model.trees = fit_boosted_trees(np.concatenate([model.features(p) for p in read])[has_text], labels)
    return model


def main_text(html: Column, spark, model: MainTextModel | None = None) -> Column:
    """Main text of a column of whole HTML pages: one line per block, white space collapsed. Null, empty
    and textless pages give an empty string. Broken markup is read as browsers do where that is simple."""
    shared = spark.sparkContext.broadcast(model or fit_main_text())

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            out: list[str] = []
            read: list[Page] = []
            for html in pages:
                read.append(read_page(html or ""))
                if sum(len(p.elements) for p in read) > ELEMENTS_AT_ONCE:
                    out += shared.value.extract(read)
                    read = []
            out += shared.value.extract(read)
            yield pd.Series(out, dtype=object)

    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return pandas_udf(extract, StringType())(html.cast("string"))


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    found = pages.select("page_id", "url", main_text(F.col("html"), spark).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
