"""Main text of web pages by text-to-tag ratios.

The standard library's HTML parser feeds events to a reader that cuts the page into
lines, one per block of text, and keeps the elements around them as a tree. Parts whose
tag or name marks them as menus, notices, adverts or comments are set aside.

A page that names its article is taken at its word. On all others the lines' ratios of
characters to tags decide: they are smoothed with a Gaussian kernel and parted in two
clusters by the threshold that parts them best. The content region is the cluster of
high ratios, with the shorter lines, such as headlines, that stand directly in an element
around it and are no links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold no main text.
ASIDE = frozenset("aside button dialog footer head header iframe menu nav noscript object script select style svg template textarea title".split())
#: Elements that name the main text.
ARTICLES = frozenset(("article", "main"))
#: Elements that hold a single paragraph.
PARAGRAPHS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
#: Elements that may lack an end tag: those which the start of another one closes.
CELLS, ROWS = ("td", "th"), ("td", "th", "tr")
CLOSES = {"li": ("li",), "p": ("p",), "option": ("option",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": CELLS, "th": CELLS, "tr": ROWS, "tbody": (*ROWS, "thead", "tbody"), "tfoot": (*ROWS, "tbody")}
#: What can stand before and after a word of the two lists below in one class name, as in ``site-footer`` and ``nav-item``.
BEFORE = r"(?:(?:site|page|global|main|primary|secondary|top|bottom|left|right|mobile|post|entry|article|user|wp|cookie|social|share|nav|menu|footer|sidebar|ad|blog)[_-])*"
AFTER = r"(?:[_-](?:area|bar|block|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|menu|nav|panel|posts?|right|section|slot|text|top|unit|widgets?|wrap|wrapper|[0-9]+))*"
#: Names of parts that are no main text, however long they are.
ASIDE_NAME = re.compile(
    rf"{BEFORE}(?:ads?|advert\w*|breadcrumbs?|comments?|comment\w*list|consent|cookies?|disqus|newsletter|popup|promo|promoted|related|replies|respond|sponsor\w*|subscribe){AFTER}", re.IGNORECASE
)
#: Names of parts that are no main text, but which some pages give to the element around it.
FRAME_NAME = re.compile(rf"{BEFORE}(?:banner|footer|masthead|menu|modal|nav|navbar|navigation|notice|share|sharing|sidebar|social|toolbar|widget){AFTER}", re.IGNORECASE)
SPACE = re.compile(r"\s+")
SIGMA = 1.0
#: Ratios that differ by less than this factor form a single cluster.
LEAST_CONTRAST = 4


class LineReader(HTMLParser):
    """Collects lines as (text, tags before and in it, element, characters in links), and elements in the order of their start tags.

    An element is (its parent, its tag, whether its tag or name sets it aside, whether it is
    a frame). Frames are forms and elements with a ``FRAME_NAME``; ``set_aside`` decides about them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.elements: list[tuple[int, str, bool, bool]] = [(0, "", False, False)]
        self.open = [0]
        self.tally: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.tags = self.before = self.linked = 0
        self.in_link = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections such as ``<![endif]-->`` are comments up to the next ``>``, as in browsers."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in INLINE:
            if tag == "br":
                self.pieces.append(" ")
            self.in_link |= tag == "a"
            return
        self.end_line()
        if tag in VOID:
            return
        while self.elements[self.open[-1]][1] in CLOSES.get(tag, ()):
            self.close_last()
        names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.split()] if tag not in ("html", "body", *ARTICLES) else []
        aside = tag in ASIDE and not (tag == "header" and self.tally["article"]) or any(map(ASIDE_NAME.fullmatch, names))
        self.elements.append((self.open[-1], tag, aside, tag == "form" or any(map(FRAME_NAME.fullmatch, names))))
        self.open.append(len(self.elements) - 1)
        self.tally[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        self.in_link &= tag != "a"
        if tag in INLINE or tag in VOID:
            return
        self.end_line()
        if self.tally[tag]:
            while self.close_last() != tag:
                pass

    def close_last(self) -> str:
        tag = self.elements[self.open.pop()][1]
        self.tally[tag] -= 1
        return tag

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        self.linked += len(data.strip()) * self.in_link

    def end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.pieces)).strip()
        self.pieces = []
        if text:
            self.lines.append((text, self.tags - self.before, self.open[-1], self.linked))
            self.before = self.tags
        self.linked = 0


def inherited(elements: list[tuple], own) -> list[bool]:
    """For each element whether ``own`` holds for it or for one around it."""
    found = []
    for number, element in enumerate(elements):
        found.append(bool(own(number, element) or number and found[element[0]]))
    return found


def held_text(elements: list[tuple], lines: list[tuple], counts: list[bool]) -> list[int]:
    """How many characters of the lines that count stand inside each element."""
    held = [0] * len(elements)
    for (text, _, at, _), counted in zip(lines, counts):
        held[at] += len(text) * counted
    for number in range(len(elements) - 1, 0, -1):
        held[elements[number][0]] += held[number]
    return held


def set_aside(elements: list[tuple], lines: list[tuple]) -> list[bool]:
    """For each line whether it is no main text.

    A frame is set aside unless the page's text stands in it: a main element, or, if no
    article is free of frames, most of the text or articles that outweigh the free text.
    """
    aside = inherited(elements, lambda _, e: e[2])
    framed = inherited(elements, lambda _, e: e[3])
    in_article = inherited(elements, lambda _, e: e[1] in ARTICLES)
    article_in_frame = inherited(elements, lambda _, e: e[1] in ARTICLES and framed[e[0]])
    counts = [not aside[at] for _, _, at, _ in lines]
    held = held_text(elements, lines, counts)
    own = [(len(text), at) for (text, _, at, _), counted in zip(lines, counts) if counted]
    free = sum(size for size, at in own if not framed[at])
    free_article = any(in_article[at] and not framed[at] for _, at in own)
    outweighs = sum(size for size, at in own if article_in_frame[at]) > free
    inside: list[set[str]] = [set() for _ in elements]
    for number in range(len(elements) - 1, 0, -1):
        parent, tag, *_ = elements[number]
        inside[parent] |= inside[number] | ({tag} if tag in ARTICLES and held[number] else set())
    holds_text = lambda n: "main" in inside[n] or not free_article and (2 * held[n] > held[0] or bool(inside[n]) and outweighs)
    out = inherited(elements, lambda n, e: e[2] or e[3] and not holds_text(n))
    return [out[at] for _, _, at, _ in lines]


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """The ratios under a Gaussian kernel that is cut off at three deviations."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def high_cluster(values: np.ndarray, least_contrast: float) -> np.ndarray:
    """Which values lie above the threshold that leaves the least variance within the two clusters; all, if they differ too little."""
    if np.ptp(values) < least_contrast:
        return np.ones(len(values), bool)
    order = np.sort(values)
    n = np.arange(1, len(order))
    below, total = np.cumsum(order)[:-1], order.sum()
    between = n * (len(order) - n) * (below / n - (total - below) / (len(order) - n)) ** 2
    return values > order[np.argmax(between)]


def main_text(html: str | None) -> str:
    """The lines of the content region, joined by line breaks; empty if the page has none."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    elements = reader.elements
    aside = set_aside(elements, reader.lines)
    lines = [line for line, out in zip(reader.lines, aside) if not out]
    if not lines:
        return ""
    held = held_text(elements, lines, [True] * len(lines))
    article = next((n for n, e in enumerate(elements) if e[1] in ARTICLES and 2 * held[n] > held[0]), None)
    if article is not None:
        inside = inherited(elements, lambda n, _: n == article)
        return "\n".join(text for text, _, at, _ in lines if inside[at])
    ratios = np.log([len(text) / max(tags, 1) for text, tags, *_ in lines])
    content = high_cluster(smoothed(ratios), np.log(LEAST_CONTRAST))
    held = held_text(elements, lines, content.tolist())
    # A paragraph is an element of its own; what counts is the one around it.
    around = lambda at: elements[at][0] if elements[at][1] in PARAGRAPHS else at
    return "\n".join(text for (text, _, at, linked), chosen in zip(lines, content) if chosen or held[around(at)] and 2 * linked < len(text))


def extract_pages(df: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Rows (page_id, url, text), one per input row; NULL html gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    id_type, url_type = (df.schema[c].dataType.simpleString() for c in (page_id, url))
    return df.select(F.col(page_id), F.col(url), F.col(html)).mapInArrow(run, f"page_id {id_type}, url {url_type}, text string")
