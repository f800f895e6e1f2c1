"""Extract the main text of web pages with boosted trees over the features of their elements.

Trees score every element that holds text by its size, density of text and
links, attribute words, depth and siblings.  Decoding then keeps or drops
whole subtrees: nothing below a dropped element is kept, and an element is
kept only if that pays for it and what is kept below it.

The trees learn from invented pages of many layouts, where it is known which
elements were made for the text, so they depend on no table's own pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.boosting import Trees, fit_trees
from quarry.llm.layouts import Page
from quarry.llm.texts import map_texts
from quarry.session import materialize

# Invented pages to learn from.
SAMPLE_PAGES = 2_000

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is no markup, and others that are never text to read.
RAW = frozenset("script style textarea title".split())
UNREAD = frozenset("head script style textarea title noscript template select option button form svg iframe "
                   "object canvas audio video".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
# Elements that end an open one of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = frozenset("ul ol dl table div article section main aside nav footer header body td th blockquote".split())

# Words in tags, classes and ids that tell an article from what surrounds it.
ARTICLE = frozenset("article main content post entry story body text".split())
AROUND = frozenset("""
    nav navigation menu header footer aside sidebar widget ad ads advert advertisement banner promo sponsor
    sponsored cookie consent notice popup modal overlay newsletter subscribe share social related recommended
    comment comments reply replies discussion breadcrumb breadcrumbs pagination search login copyright toolbar
    disqus respond responses gdpr privacy alert masthead colophon topbar trending popular rail
""".split())
# Stands for the share of an element that is not there.
NOWHERE = 2.0


class Element:
    __slots__ = ("tag", "words", "parent", "depth", "children", "parts", "own", "size", "linked", "tags", "at",
                 "marks", "article", "around", "named")

    def __init__(self, tag: str, attributes: str, parent: Element | None, at: int):
        self.tag, self.parent, self.at = tag, parent, at
        names = " ".join(NAMES.findall(attributes)).lower() if attributes else ""
        self.words = {tag, *WORD.findall(names)}
        self.depth = parent.depth + 1 if parent else 0
        self.children: list[Element] = []
        # Text and child elements in page order.
        self.parts: list[str | Element] = []
        self.own = self.size = self.linked = self.tags = self.marks = 0
        # Share of the page's text in the nearest element named like an article, or like what surrounds one.
        self.article = self.around = NOWHERE
        self.named = (parent.named if parent else 0) + (not AROUND.isdisjoint(self.words))


def parse(page: str) -> Element:
    """The element tree of a page; unclosed and stray tags are mended as they come."""
    root = here = Element("html", "", None, 0)
    at = 0
    while match := TOKEN.search(page, at):
        if match.start() > at and here.tag not in UNREAD:
            here.parts.append(html.unescape(page[at:match.start()]))
        at = match.end()
        close, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if close:
            up = here
            while up and up.tag != tag and not (tag in INLINE and up.tag not in INLINE):
                up = up.parent
            if up and up.tag == tag and up.parent:
                here = up.parent
            continue
        if tag in ("html", "body") and here is root:
            continue
        if tag in CLOSES:
            up = here
            while up.tag not in CLOSES[tag] and up.tag not in HOLDS and up.parent:
                up = up.parent
            if up.tag in CLOSES[tag]:
                here = up.parent
        made = Element(tag, attributes, here, at)
        here.children.append(made)
        here.parts.append(made)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>|\Z", re.I).search(page, at)
            at = end.end()
        elif tag not in VOID and not attributes.endswith("/"):
            here = made
    if here.tag not in UNREAD:
        here.parts.append(html.unescape(page[at:]))
    return root


def _measure(root: Element) -> list[Element]:
    """All elements that may be read, parents first, with sizes of their text filled in."""
    order, waiting = [], [root]
    while waiting:
        e = waiting.pop()
        order.append(e)
        e.children = [c for c in e.children if c.tag not in UNREAD]
        waiting.extend(reversed(e.children))
    for e in reversed(order):
        texts = [part for part in e.parts if isinstance(part, str)]
        direct = sum(len(text.strip()) for text in texts)
        e.own, e.size = e.own + direct, e.size + direct
        e.marks += sum(text.count(".") + text.count(",") for text in texts)
        e.linked = e.size if e.tag == "a" else e.linked
        e.tags += 1
        if e.parent:
            e.parent.size += e.size
            e.parent.linked += e.linked
            e.parent.tags += e.tags
            # Text of inline elements belongs to the block around them.
            if e.tag in INLINE:
                e.parent.own += e.own
                e.parent.marks += e.marks
    for e in order:
        share = e.size / max(1, root.size)
        e.article, e.around = (share if words & e.words else getattr(e.parent, name, NOWHERE)
                               for name, words in (("article", ARTICLE), ("around", AROUND)))
    return [e for e in order if e.tag not in INLINE]


def features(e: Element, length: int) -> list[float]:
    """Features of an element that holds text."""
    siblings = e.parent.children if e.parent else [e]
    beside = [s.size for s in siblings if s is not e]
    size = max(1, e.size)
    return [
        np.log1p(e.own), np.log1p(e.size), e.size / e.tags, e.linked / size, 100 * e.marks / max(1, e.own),
        float(e.depth), e.at / max(1, length), float(len(siblings)), sum(beside) / max(1, len(beside)),
        float(sum(s.tag == e.tag for s in siblings)), e.parent.linked / max(1, e.parent.size) if e.parent else 0.0,
        np.log1p(e.parent.size) if e.parent else 0.0, float(e.tag == "p"), float(e.tag[:1] == "h" and e.tag[1:].isdigit()),
        float(e.tag == "li"), e.article, e.around, float(e.named), float(len(e.words & ARTICLE)),
    ]


def main_text(page: str, trees: Trees) -> str:
    """The text of the elements kept, each block with single blanks, joined by a blank."""
    elements = _measure(parse(page))
    chance = np.clip(trees.score(np.array([features(e, len(page)) for e in elements])), 1e-6, 1 - 1e-6)
    gain = dict(zip(map(id, elements), (np.log(chance / (1 - chance)) * [e.own for e in elements]).tolist()))
    worth: dict[int, float] = {}
    for e in reversed(elements):
        below, inner = 0.0, list(e.children)
        while inner:
            child = inner.pop()
            if child.tag in INLINE:
                inner.extend(child.children)
            else:
                below += worth[id(child)]
        worth[id(e)] = max(0.0, gain[id(e)] + below)
    parts: list[str] = []
    waiting: list[str | Element] = [elements[0]]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            parts.append(part)
        elif part.tag in INLINE:
            waiting.extend(reversed(part.parts))
        elif part.tag == "br":
            parts.append(" ")
        elif part.tag not in UNREAD and worth[id(part)] > 0:
            waiting.extend([" ", *reversed(part.parts), " "])
    return " ".join("".join(parts).split())


def fit_extraction(spark: SparkSession, sample_pages: int = SAMPLE_PAGES) -> Trees:
    """Trees that tell elements with main text from others, learned from ``sample_pages`` invented pages."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(features(e, len(page.source)), int(page.is_main(e.at)))
                    for page in map(Page, batch.column(0).to_pylist())
                    for e in _measure(parse(page.source)) if e.own]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.float64())),
                                              pa.array([r[1] for r in rows], pa.int32())], ["features", "label"])

    seeds = spark.range(0, sample_pages, numPartitions=8)
    return fit_trees(materialize(seeds.mapInArrow(describe, "features array<double>, label int"), "page_elements"))


def extract_text(pages: DataFrame, trees: Trees, keep: list[str], page: str = "html") -> DataFrame:
    """The ``keep`` columns of every row with ``text``; empty for null, empty and textless pages."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)
    return map_texts(pages, keep, page, "text string",
                     lambda sources: [[main_text(s, shared.value) if s else "" for s in sources]])
