"""Main text of web pages by a conditional random field over the page's text blocks.

A page is cut into leaf blocks: text between the tags of block elements. Each block
is article or not. What speaks for either are its ancestors (elements, and what their
class, id and role names say; the innermost element that says anything counts apart
from those around it) and its text: length, share of links, punctuation. The
field also knows how often one kind follows another, and Viterbi finds the best
labels for the whole page. It learns from `labelled_pages`.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property, lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from momoflow.llm.chain_field import best_labels, fit_field
from momoflow.llm.labelled_pages import labelled_pages
from momoflow.sources.tables import read_table

#: Elements that stand within a line of text. All others start a block of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content a reader doesn't see as text.
HIDDEN = frozenset("script style title template noscript svg math iframe object select textarea".split())
#: Hidden elements that a closing slash in the start tag ends, like all those inside them.
FOREIGN = frozenset(["svg", "math"])
#: Elements that end at the start of the next one of their kind, or when their parent ends.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: A new paragraph also ends at the start of these.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

ELEMENTS = "nav header footer aside form article main section ul ol table blockquote pre figure h1 h2 h3 h4 p li td button label div".split()
#: What words in class, id and role names hint at.
HINTS = {
    "menu": "nav menu navigation breadcrumb breadcrumbs toc tabs pagination pager".split(),
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner".split(),
    "side": "sidebar side aside related recommended widget popular complementary rail".split(),
    "column": "left right".split(),
    "comments": "comment comments reply replies discussion disqus respond".split(),
    "foot": "footer foot copyright legal contentinfo colophon".split(),
    "head": "header masthead logo top branding".split(),
    "notice": "cookie cookies consent notice alert gdpr modal popup subscribe newsletter signup warning".split(),
    "form": "search login form share social".split(),
    "article": "article content post entry story main body text".split(),
}
_HINT = {word: name for name, words in HINTS.items() for word in words}
#: What these elements say of their content by themselves.
MEANINGS = {"nav": "menu", "aside": "side", "footer": "foot", "header": "head", "form": "form", "article": "article", "main": "article"}
#: Names that tell which parts a page has, not what the element is: "has-sidebar", and all those of the whole page.
_PARTS = re.compile(r"\b(has|with|no|without)-\S*")
WHOLE_PAGE = frozenset(["html", "body"])
_FEATURES = {name: i for i, name in enumerate([*ELEMENTS, *(f"{place} {name}" for place in ("in", "around") for name in HINTS)])}
_SPACE = re.compile(r"\s+")


def _hints(tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """What an element's kind and names say of its content."""
    if tag in WHOLE_PAGE:
        return frozenset()
    found = {MEANINGS[tag]} if tag in MEANINGS else set()
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            found |= {_HINT[word] for word in re.split(r"[^a-z]+", _PARTS.sub("", value.lower())) if word in _HINT}
    return frozenset(found)


@dataclass(frozen=True)
class Place:
    """Where an element stands: the elements around it, the hints of the innermost one that
    gives any, those of the others, and whether one is marked `data-main`."""

    elements: frozenset[str] = frozenset()
    inner: frozenset[str] = frozenset()
    outer: frozenset[str] = frozenset()
    main: bool = False

    def within(self, tag: str, attrs: list[tuple[str, str | None]]) -> Place:
        """The place inside a further element."""
        hints, main = _hints(tag, attrs), self.main or any(name == "data-main" for name, _ in attrs)
        known = tag not in ELEMENTS or tag in self.elements
        if known and not hints and main == self.main:
            return self
        elements = self.elements if known else self.elements | {tag}
        return Place(elements, hints, self.outer | self.inner, main) if hints else Place(elements, self.inner, self.outer, main)

    @cached_property
    def features(self) -> list[int]:
        return [_FEATURES[name] for name in (*self.elements, *(f"in {hint}" for hint in self.inner), *(f"around {hint}" for hint in self.outer))]


class PageBlocks(HTMLParser):
    """Collects a page's blocks: text, place, and characters in links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, Place, int]] = []
        self.open: list[tuple[str, Place]] = [("", Place())]
        #: Places in `open` of the elements that aren't inline, and how many elements of each name are open.
        self.outer, self.names = [0], Counter()
        self.text: list[str] = []
        self.linked = self.hidden = self.links = 0

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.blocks.append((text, self.open[self.outer[-1]][1], self.linked))
        self.text, self.linked = [], 0

    def _pop(self, at: int) -> None:
        """Close the open elements from `at` on."""
        if self.outer[-1] >= at:
            self._end_block()
        while self.outer[-1] >= at:
            self.outer.pop()
        for name, _ in self.open[at:]:
            self.names[name] -= 1
            self.hidden -= name in HIDDEN
            self.links -= name == "a"
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE and tag in VOID:
            self.text.append(" ")
            return
        inline = tag in INLINE or tag in FOREIGN or self.hidden > 0
        if not inline:
            self._end_block()
            closes = CLOSES.get(tag, frozenset()) | ({"p"} if tag in ENDS_PARAGRAPH else frozenset())
            if self.open[self.outer[-1]][0] in closes:
                self._pop(self.outer[-1])
        if tag in VOID:
            return
        if not inline:
            self.outer.append(len(self.open))
        self.names[tag] += 1
        place = self.open[-1][1]
        self.open.append((tag, place if tag in INLINE else place.within(tag, attrs)))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN or any(self.names[name] for name in FOREIGN):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self.names[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._pop(at)
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str) -> list[tuple[str, Place, int]]:
    parser = PageBlocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


def block_features(blocks: list[tuple[str, Place, int]]) -> np.ndarray:
    """One row per block: ancestors, and measures of its text."""
    x = np.zeros((len(blocks), len(_FEATURES) + 6))
    for i, (text, place, linked) in enumerate(blocks):
        x[i, place.features] = 1
        words = text.count(" ") + 1
        x[i, -6:] = min(np.log1p(words), 5), min(linked / len(text), 1), text[-1] in ".!?…\"”»", min(text.count(",") / words, 0.2), "©" in text, 1
    return x


@lru_cache(1)
def train_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Weights of the field, learned from the labelled pages."""
    pages = [page_blocks(page) for page in labelled_pages()]
    label = np.array([place.main for page in pages for _, place, _ in page], int)
    first = np.concatenate([[0], np.cumsum([len(page) for page in pages])])
    return fit_field(np.concatenate([block_features(page) for page in pages]), label, first, steps=200)


def main_text(html: Column) -> Column:
    """The article of a page: its blocks in page order, one per line, white space in
    a block made single. Null, empty and text-free pages give an empty text."""
    weights, moves = train_blocks()

    def extracted(pages: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(pages), 256):
            found = [page_blocks(page.as_py() or "") for page in pages[start : start + 256]]
            first = np.concatenate([[0], np.cumsum([len(blocks) for blocks in found])])
            x = np.concatenate([block_features(blocks) for blocks in found])
            main = best_labels(np.column_stack([np.zeros(len(x)), x @ weights]), moves, first)
            out += ["\n".join(block[0] for block, keep in zip(blocks, main[a:]) if keep) for blocks, a in zip(found, first)]
        return pa.array(out, pa.string())

    extracted.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(extracted, "string")(html.cast("string"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of `pages` (page_id, url, html). Other columns are ignored."""
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
