"""The main text of web pages: text-to-tag ratios over parser events.

The standard library's parser streams through a page once. Each block of text becomes a line with the
ratio of its characters to its tags. Smoothed along the page with a Gaussian, high ratios cluster
where the article is and low ones in menus, link lists and other furniture. The clusters choose
the region; within it short lines stay, since they belong to the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import corpus_table

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Elements that never hold article text.
_FURNITURE = frozenset(
    "aside button canvas dialog footer head iframe label legend menu nav noscript object script select style svg "
    "template textarea".split())
#: Elements that a page's head may hold; any other one ends a head that was left open.
_IN_HEAD = frozenset("base head html link meta noscript script style template title".split())
_FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search "
                             "toolbar".split())
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|newsletter|subscribe|popup|"
    r"modal|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|comments?|disqus|replies|share|sharing|social|"
    r"related|widget)(?:$|[\s_-])", re.I)
#: The same for parts of an article, whose ids often repeat the words of their headings.
_COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An element that starts ends an open one of these kinds, as pages leave out their end tags.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
         "option": ("option",)}


#: How much more content than any marked article the rest of a page must hold to be its article.
TEASER_FACTOR = 3
#: Blocks whose text belongs to the element around them.
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 pre".split())


@dataclass
class Line:
    """A block of text: its characters in links, its tags, the region it lies in, the element around it,
    and the elements around it that are named like furniture."""

    text: str
    linked: int
    tags: int
    region: int
    parent: int = 0
    named: tuple[int, ...] = ()


class _Lines(HTMLParser):
    """Turns parser events into lines. Furniture yields no lines but counts as a gap.

    A form, or a block that is furniture by its name alone, is judged at the end of the page: it stays if it is
    or holds an article, or holds most of the page's text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        #: Element, whether it is furniture; outside it: region, parent and blocks named like furniture.
        self.open: list[tuple[str, bool, int, int, tuple[int, ...]]] = []
        self.elements = self.parent = 0
        self.named: tuple[int, ...] = ()
        self.with_article: set[int] = set()
        self.count: Counter[str] = Counter()
        self.furniture = self.region = self.regions = 0
        self.parts: list[str] = []
        self.tags = self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self.count["head"] and tag not in _IN_HEAD:
            self._close("head")
        if tag in _BLOCK:
            self._end_line()
            if self.count["p"]:
                self._close("p")
        for before in _ENDS.get(tag, ()):
            if self.open and self.open[-1][0] == before:
                self._close(before)
        if tag in _VOID:
            self.parts.append(" " if tag == "br" else "")
            return
        values = dict(attrs)
        furniture, named = self._is_furniture(tag, values), self._is_named_furniture(tag, values)
        self.open.append((tag, furniture or named and tag not in _BLOCK, self.region, self.parent, self.named))
        furniture = self.open[-1][1]
        self.elements += 1
        if tag in _BLOCK and tag not in _PARAGRAPHS:
            self.parent = self.elements
        if named and tag in _BLOCK:
            self.named += (self.elements,)
        self.count[tag] += 1
        self.furniture += furniture
        if tag in ("article", "main") and not self.furniture and not self.region:
            self.with_article.update(self.named)
            self.regions += 1
            self.region = self.regions

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only void elements can close themselves

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in _BLOCK:
            self._end_line()
        if self.count[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.furniture:
            self.parts.append(data)
            if self.count["a"]:
                self.linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_line()
        size: Counter[int] = Counter()
        for line in self.lines:
            size.update(dict.fromkeys(line.named, len(line.text)))
        most = sum(len(line.text) for line in self.lines) / 2
        kept, tags = [], 0
        for line in self.lines:
            tags += line.tags
            if all(block in self.with_article or size[block] > most for block in line.named):
                line.tags, tags = tags, 0
                kept.append(line)
        self.lines = kept

    def _is_furniture(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in _FURNITURE or tag == "header" and not self.region:
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        return bool("hidden" in attrs or attrs.get("aria-hidden") == "true" or attrs.get("role") in _FURNITURE_ROLES
                    or re.search(r"display\s*:\s*none", attrs.get("style") or ""))

    def _is_named_furniture(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag == "form":
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        name, kinds = attrs.get("id") or "", attrs.get("class") or ""
        if tag in _HEADINGS:
            name = ""
        elif tag == "section" and self.region and not _COMMENT_NAMES.search(name):
            name = ""
        return bool(_FURNITURE_NAMES.search(f"{kinds} {name}"))

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and whatever was left open inside."""
        while self.open:
            name, furniture, region, self.parent, self.named = self.open.pop()
            self.count[name] -= 1
            self.furniture -= furniture
            self.region = region
            if name == tag:
                return

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.linked, self.tags, self.region, self.parent, self.named))
            self.tags = 0
        self.parts, self.linked = [], 0


def content_lines(lines: list[Line], spread: float = 1.5) -> list[Line]:
    """The lines of the article.

    Lines cluster as content where the smoothed ratio reaches its standard deviation. If the page
    marks articles, the one with most content is taken whole, unless the text outside them holds
    ``TEASER_FACTOR`` times as much: then they are teasers beside it. If there are none, everything from the first
    content line (or the heading right before it) to the last is, and so are the paragraphs next to these in
    the same element, but for lines that are mostly links.
    """
    if not lines:
        return []
    ratio = np.array([(len(x.text) - x.linked) / max(1, x.tags) for x in lines], float)
    reach = np.arange(-4, 5)
    weights = np.exp(-0.5 * (reach / spread) ** 2)
    smooth = np.convolve(np.pad(ratio, 4, mode="edge"), weights / weights.sum(), mode="valid")
    dense = smooth >= smooth.std()
    mass: Counter[int] = Counter()
    for line, content in zip(lines, dense, strict=True):
        mass[line.region] += (len(line.text) - line.linked) * (1 if content else 0.1)
    del mass[0]
    outside = sum(len(line.text) - line.linked for line, content in zip(lines, dense, strict=True)
                  if content and not line.region and not line.named)
    if mass and outside > TEASER_FACTOR * max(mass.values()):
        return content_lines([line for line in lines if not line.region], spread)
    if mass:
        best = max(mass, key=lambda region: (mass[region], -region))
        return [line for line in lines if line.region == best]
    places = np.flatnonzero(dense & (ratio > 0))
    if not len(places):
        return lines
    first, last = places[0], places[-1]
    while first and _continues(lines[first - 1], lines[first]):
        first -= 1
    while last + 1 < len(lines) and _continues(lines[last + 1], lines[last]):
        last += 1
    first = min(first, max(0, places[0] - 1))
    return [line for line in lines[first:last + 1] if 2 * line.linked <= len(line.text)]


def _continues(line: Line, content: Line) -> bool:
    return line.parent == content.parent and 2 * line.linked <= len(line.text)


def main_text(html: str | None) -> str:
    """The article of a page, a line per block, or an empty text."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    return "\n".join(line.text for line in content_lines(parser.lines))


def extracted_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``html``) with a column ``text`` in its place, the page's main text.

    White space within a block is one space. Menus, headers and footers of the page, sidebars, notices,
    adverts, forms, scripts and reader comments are left out; an article's own heading stays. NULL and
    empty pages, and pages without text, have an empty text. Each page is read where it is stored.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]
    schema = pages.select(*others).schema.add("text", "string")

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            texts = pa.array(map(main_text, batch.column(len(others)).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*others, "text"])

    return pages.select(*others, "html").mapInArrow(batches, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    return extracted_pages(pages).withColumn("n_chars", F.length("text").cast("long"))
