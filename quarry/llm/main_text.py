"""Extract the main text of web pages by tag-path ratios.

Blocks of an article share their path of tags from the root, and so do the
items of a menu, but an article's paths carry far more text and punctuation
per node.  For each page the text length and punctuation of every path are
summed, smoothed over the paths beside it, and fused into one score.  Blocks
on paths above the page's threshold are the content.  Short blocks (titles,
captions, list items) score low wherever they are, so they are kept where
they stand next to the content, in the smallest element that holds all of it.

Names of classes are a hint only: they lower the score of a path, or mark what
lies beside the article (comments, sidebars), unless most of the content is there.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import filled

# Elements without end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that don't interrupt a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements whose text is never part of an article.
NEVER = frozenset("head script style noscript template nav footer aside button select textarea dialog iframe svg object "
                  "menu title".split())
# The only elements in a head; any other ends it, whether it was closed or not.
IN_HEAD = frozenset("title meta link style script base noscript template".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Names of elements beside an article, and names that only make it less likely that an element is part of one.
BESIDE = frozenset("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent "
                   "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter pagination respond "
                   "responses sidebar signup sponsor sponsored subscribe toolbar topbar".split())
DOUBTFUL = frozenset("disclaimer notice notices overlay popup promo promoted related share sharing social widget".split())
# Words that go with those in a name without changing what it means.
_LAYOUT = frozenset("area bar block body box button buttons container content form group holder icons inner items left links "
                    "list main outer page panel posts right row section site text thread top wrap wrapper".split())
_DOUBT = 0.25
# An open element that a start tag ends: text blocks end each other, and so do items and cells.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
_LISTS = frozenset("ul ol dl table select".split())
_WORDS = re.compile(r"[a-z]{2,}")
_PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")
_COPYRIGHT = re.compile(r"\W*(©|\(c\) *\d|copyright\b|all rights reserved)", re.IGNORECASE)


class _Element(NamedTuple):
    tag: str
    parent: int
    path: int
    hidden: bool  # holds no content, nor does anything in it


class _Block(NamedTuple):
    element: int
    path: int
    text: str
    linked: bool  # most of it is links


def _named_after(marks: str, names: frozenset[str]) -> bool:
    """Whether a class, id or role says no more than one of ``names``: "share-buttons" does, "share-prices" says more."""
    for mark in marks.split():
        words = set(_WORDS.findall(mark))
        if not words.isdisjoint(names) and words <= BESIDE | DOUBTFUL | _LAYOUT:
            return True
    return False


class _Page(HTMLParser):
    """The text blocks of a page in order, and which of them each element holds.

    Elements and paths are numbered and know their parent, so a page takes
    time and memory in proportion to its length, however deep its tags are nested.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", -1, 0, False)]
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.held: dict[int, list[int]] = {0: [0, 0]}  # first block of an element, and the one after its last
        self.paths: dict[tuple[int, str], int] = {}
        self.doubt = [1.0]  # by path: what names say about it
        self.blocks: list[_Block] = []
        self.beside: list[int] = []
        self.articles: set[int] = set()
        self.parts: list[str] = []
        self.link_depth = self.link_chars = 0
        self.feed(html)
        self.close()
        self.end_block()
        self._close_from(0)

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                at = self.open[-1]
                self.blocks.append(_Block(at, self.elements[at].path, text, self.link_chars * 2 > len(text)))
            self.parts.clear()
        self.link_chars = 0

    def _close_from(self, place: int) -> None:
        for e in self.open[place:]:
            self.held[e][1] = len(self.blocks)
            self.open_tags[self.elements[e].tag] -= 1
        del self.open[place:]
        if self.link_depth > len(self.open):
            self.link_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.elements[self.open[-1]].tag == "head" and tag not in IN_HEAD:
            self._close_from(len(self.open) - 1)
        if tag in INLINE:
            if tag == "a":
                self.link_depth = len(self.open)
            elif tag == "br":
                self.parts.append("\n")
            return
        self.end_block()
        if tag in VOID:
            return
        ends = _ENDS.get(tag, ())
        if self.elements[self.open[-1]].tag == "p":
            self._close_from(len(self.open) - 1)
        if any(self.open_tags[t] for t in ends):
            for place in range(len(self.open) - 1, 0, -1):
                name = self.elements[self.open[place]].tag
                if name in ends:
                    self._close_from(place)
                    break
                if name in _LISTS:
                    break
        parent, number = self.open[-1], len(self.elements)
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower() if attrs else ""
        above = self.elements[parent]
        key = above.path, f"{tag}.{marks}"
        if key not in self.paths:
            self.paths[key] = len(self.doubt)
            self.doubt.append(self.doubt[above.path] * (_DOUBT if marks and _named_after(marks, DOUBTFUL) else 1))
        if tag in ("article", "main"):
            self.articles.add(number)
        elif tag == "form" or (tag == "header" and not (self.open_tags["article"] or self.open_tags["main"])) or (
                attrs and tag not in ("html", "body") and (_named_after(marks, BESIDE) or any(k == "hidden" for k, _ in attrs))):
            self.beside.append(number)
        self.elements.append(_Element(tag, parent, self.paths[key], above.hidden or tag in NEVER))
        self.held[number] = [len(self.blocks), 0]
        self.open.append(number)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self.link_depth = 0
        elif self.open_tags[tag] > 0:
            self.end_block()
            place = len(self.open) - 1
            while self.elements[self.open[place]].tag != tag:
                place -= 1
            self._close_from(place)

    def handle_data(self, data: str) -> None:
        top = self.elements[self.open[-1]]
        if top.tag == "head" and not data.isspace():
            self._close_from(len(self.open) - 1)
            top = self.elements[self.open[-1]]
        if not top.hidden:
            self.parts.append(data)
            if self.link_depth:
                self.link_chars += len(data)


def path_scores(blocks: list[tuple[int, str, bool]]) -> dict[int, float]:
    """Score of every tag path from its blocks (path, text, linked): text and punctuation per node, smoothed and fused."""
    length, points, nodes = Counter(), Counter(), Counter()
    for path, text, linked in blocks:
        nodes[path] += 1
        length[path] += 0 if linked else len(text)
        points[path] += 0 if linked else len(_PUNCTUATION.findall(text))
    paths = list(nodes)  # in page order

    def smoothed(total: Counter) -> list[float]:
        ratio = [total[p] / nodes[p] for p in paths]
        return [sum(w * ratio[j] for j, w in ((i - 1, 1), (i, 2), (i + 1, 1)) if 0 <= j < len(paths))
                / sum(w for j, w in ((i - 1, 1), (i, 2), (i + 1, 1)) if 0 <= j < len(paths)) for i in range(len(paths))]

    # Many nodes of one path weigh more than one node with as much text each.
    return {p: a * (1 + b) * math.log1p(nodes[p]) for p, a, b in zip(paths, smoothed(length), smoothed(points))}


class _Counted:
    """How many of some blocks lie between two places of a page."""

    def __init__(self, chosen: list[int], size: int):
        marks = [0] * (size + 1)
        for i in chosen:
            marks[i + 1] = 1
        self.before = list(accumulate(marks))

    def within(self, start: int, end: int) -> int:
        return self.before[end] - self.before[start]


def _content(page: _Page, among: list[int]) -> list[int]:
    """Those of the blocks ``among`` whose path scores at least half of the mean."""
    scores = path_scores([(b.path, b.text, b.linked) for b in map(page.blocks.__getitem__, among)])
    scores = {p: s * page.doubt[p] for p, s in scores.items()}
    threshold = sum(scores.values()) / max(1, len(scores)) / 2
    return [i for i in among if scores[page.blocks[i].path] >= threshold]


def _without_surroundings(page: _Page) -> list[int]:
    """The blocks that don't lie in an element beside the article.

    An element with most of the content isn't beside it, unless the page has
    its articles (elements that name themselves so) elsewhere: comments
    can be longer than what they are about.
    """
    everything = list(range(len(page.blocks)))
    if not page.beside:
        return everything
    held = [0] * (len(everything) + 1)
    for i in _content(page, everything):
        held[i + 1] = len(page.blocks[i].text)
    held = list(accumulate(held))
    around = {e for e in page.beside if 2 * (held[page.held[e][1]] - held[page.held[e][0]]) > held[-1]}

    def outside(elements: set[int]) -> list[int]:
        depth = [0] * (len(everything) + 1)
        for e in elements:
            start, end = page.held[e]
            depth[start] += 1
            depth[end] -= 1
        return [i for i, d in enumerate(accumulate(depth[:-1])) if not d]

    clear = _Counted(outside(set(page.beside)), len(everything))
    if articles := [a for a in page.articles if clear.within(*page.held[a])]:
        around = {e for e in around if any(page.held[e][0] <= page.held[a][0] and page.held[a][1] <= page.held[e][1] for a in articles)}
    return outside(set(page.beside) - around)


def main_text(html: str) -> str:
    """The article of one page; its blocks are joined by blank lines."""
    page = _Page(html)
    blocks = _without_surroundings(page)
    content = _content(page, blocks)
    if not content:
        return ""
    first, last = content[0], content[-1]
    # Elements around all content, the smallest first; a block's own element is no article.
    around, e = [], page.elements[page.blocks[first].element].parent
    while e >= 0:
        if page.held[e][1] > last:
            around.append(e)
        e = page.elements[e].parent
    titles = [i for i in blocks if page.elements[page.blocks[i].element].tag == "h1"]
    title = _Counted(titles, len(page.blocks))
    # The title and the lead may stand before the element with the body.
    article = next((e for e in around if e in page.articles or title.within(*page.held[e])),
                   around[0] if around else 0)
    start, end = page.held[article]
    inside = [i for i in blocks if start <= i < end]
    strong = set(content)
    if not page.articles.isdisjoint(around[around.index(article):] if around else ()):
        # It says itself that it is an article: only what is in doubt goes.
        return "\n\n".join(page.blocks[i].text for i in inside if i in strong or page.doubt[page.blocks[i].path] == 1)
    # Elsewhere short blocks must be next to the content: after the title, between, or at the end of a smaller element than the page.
    titled = [i for i in titles if start <= i < first]
    begin = titled[-1] if titled else first
    for i in reversed([i for i in inside if i < begin]):
        if page.elements[page.blocks[i].element].tag not in HEADINGS:
            break
        begin = i
    stop = last + 1 if page.elements[article].tag in ("", "html", "body") else end

    def belongs(i: int) -> bool:
        b = page.blocks[i]
        if i > content[len(content) // 2] and len(b.text) < 200 and _COPYRIGHT.match(b.text):
            return False
        return i in strong or (begin <= i < stop and not b.linked and page.doubt[b.path] == 1)

    return "\n\n".join(page.blocks[i].text for i in inside if belongs(i))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` (the article, empty if the page has none) and ``n_chars``.

    Null html counts as empty.  Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by two
    line breaks in page order.  Rows that repeat stay; other columns are
    ignored.
    """
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    text: Column = extracted(filled(F.col(html_col)))
    return (pages.select(F.col(id_col), F.col(url_col), text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
