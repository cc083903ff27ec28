"""Main text of web pages, by the ratio of text to tags.

Articles have long stretches of text with few tags; menus, footers and lists
of links have many tags around little text. Parser events cut a page into
lines, one for each block of text. Each line's characters are divided by its
tags, the ratios are smoothed over neighbouring lines with a Gaussian window,
and a threshold separates them into two clusters. The smallest region (article,
section or other container) that holds all lines above it and the headings
before them is elected; inside an article or main element, that element is. All
text of the elected region is kept, short lines between long ones included,
except for what its element marks as something else: navigation, forms,
adverts, notices, reader comments and the like. Such a mark says nothing where
it stands on a wrapper of the whole article, as in ``class="has-sidebar"``.
"""

from __future__ import annotations

import re
from collections import Counter
from heapq import heapify, heappop, heappush
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upliftkit.config import table_path

#: Lines whose ratios are smoothed together, to each side of a line.
SMOOTHING = 2

#: Characters that tell an article from an advert or a notice, where a page holds nothing else.
LEAST_ARTICLE = 200

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose text runs on within a line.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)

#: Elements that never hold main text.
OTHER = frozenset(
    "aside audio button canvas datalist dialog footer head iframe menu nav noembed noframes noscript"
    " object option script select style svg template textarea title video".split()
)

#: Elements that may be the region of the main text.
REGION = frozenset("article body div main section td".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Words of a class, id or role that mark something other than main text.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|outbrain|pagination|popup"
    r"|promo|promoted|related|replies|search|share|sharing|sidebar|signup|skip|social|sponsor|sponsored|subscribe"
    r"|taboola|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)

#: Words that mark what readers or partners wrote, however much of the page it is.
FOREIGN = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|outbrain|related|replies|taboola)(?:$|[\s_-])", re.IGNORECASE)

#: Elements that an open element of the first kind ends when one of the second starts.
ENDED_BY = {
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu"
        " nav ol p pre section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}


class _Open(NamedTuple):
    """An open element, with what holds for all text in it."""

    name: str = ""
    dropped: bool = False
    mark: int = 0
    region: int = 0
    in_article: bool = False
    in_heading: bool = False
    # Place of the innermost open block.
    block: int = 0


class _Line(NamedTuple):
    text: str
    tags: int
    region: int
    mark: int
    heading: bool
    title: bool
    in_article: bool


class _Lines(HTMLParser):
    """Cuts a page into lines. Regions and marks are numbered from 1; ``parents`` and ``marks`` link each to its outer one."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.parents, self.names = [0], [""]
        self.marks, self.foreign = [0], [False]
        self.open = [_Open()]
        self.count: Counter[str] = Counter()
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            at = self.open[-1]
            self.lines.append(_Line(text, self.tags, at.region, at.mark, at.in_heading, self.count["h1"] > 0, at.in_article))
            self.tags = 0
        self.text = []

    def close_from(self, at: int) -> None:
        self.count.subtract(element.name for element in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_line()
            # A block ends a paragraph or item that was left open, with the inline elements in it.
            at = self.open[-1].block
            if tag in ENDED_BY.get(self.open[at].name, ()):
                self.close_from(at)
        if tag in VOID:
            return
        around = self.open[-1]
        mark, region = around.mark, around.region
        words = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        marked = tag in ("form", "fieldset") or tag == "header" and not around.in_article
        if hidden or marked or tag not in ("html", "body", "article", "main") and words and MARKS.search(words):
            self.marks.append(mark)
            self.foreign.append(bool(FOREIGN.search(words)))
            mark = len(self.marks) - 1
        if tag in REGION:
            self.parents.append(region)
            self.names.append(tag)
            region = len(self.parents) - 1
        article, heading = around.in_article or tag in ("article", "main"), around.in_heading or tag in HEADINGS
        block = around.block if tag in INLINE else len(self.open)
        self.open.append(_Open(tag, around.dropped or tag in OTHER, mark, region, article, heading, block))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if not self.count[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].name == tag:
                self.close_from(at)
                return
            if tag in INLINE and self.open[at].name not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.text.append(data)

    def main_lines(self) -> list[_Line]:
        """The lines outside marked elements. A mark around most of the page's own text does not count."""
        size, leading = [0] * len(self.marks), [False] * len(self.marks)
        for line in self.lines:
            size[line.mark] += len(line.text)
            leading[line.mark] |= line.title or line.in_article
        own = sum(n for n, foreign in zip(size, self.foreign) if not foreign)
        clear = [True] + [False] * (len(self.marks) - 1)
        # Inner marks have higher numbers; the text of one that does not count belongs to the next outer one.
        for mark in range(len(self.marks) - 1, 0, -1):
            alone = 10 * size[0] < size[mark] >= LEAST_ARTICLE or leading[mark] and not leading[0]
            if not self.foreign[mark] and 2 * size[mark] > own and alone:
                clear[mark] = True
                size[self.marks[mark]] += size[mark]
                leading[self.marks[mark]] |= leading[mark]
        for mark in range(1, len(self.marks)):
            clear[mark] &= clear[self.marks[mark]]
        return [line for line in self.lines if clear[line.mark]]


def _content_lines(ratios: np.ndarray) -> np.ndarray:
    """Lines of the upper of two clusters of smoothed ratios."""
    reach = np.arange(-SMOOTHING, SMOOTHING + 1)
    weights = np.exp(-0.5 * reach**2)
    padded = np.pad(ratios, SMOOTHING, mode="edge")
    smooth = np.convolve(padded, weights / weights.sum(), mode="valid")
    threshold = smooth.mean()
    for _ in range(20):
        high = smooth >= threshold
        if high.all():
            break
        middle = (smooth[high].mean() + smooth[~high].mean()) / 2
        if middle == threshold:
            break
        threshold = middle
    high = smooth >= threshold
    # Rounding can put the threshold above equal ratios.
    return high if high.any() else ~high


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty for an empty page or one without text."""
    if not html:
        return ""
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.main_lines()
    if not lines:
        return ""
    sizes = np.array([len(line.text) for line in lines])
    content = _content_lines(sizes / np.maximum(1, np.array([line.tags for line in lines])))
    # A line as long as others of the cluster is in it too, whatever the tags between sections do to its ratio.
    content |= sizes >= np.median(sizes[content]) / 2
    # Titles and the headings right before such lines are part of the text, those of teasers are not.
    held, follows = set(), False
    for line, is_content in zip(reversed(lines), reversed(content.tolist())):
        follows = is_content or follows and line.heading
        if follows or held and line.title:
            held.add(line.region)
    # Outer regions have lower numbers, so the deepest is replaced by its parent until one is left.
    deepest = [-region for region in held]
    heapify(deepest)
    while len(held) > 1:
        region = -heappop(deepest)
        held.remove(region)
        if page.parents[region] not in held:
            held.add(page.parents[region])
            heappush(deepest, -page.parents[region])
    elected = outer = held.pop()
    while outer and page.names[outer] not in ("article", "main"):
        outer = page.parents[outer]
    kept = {outer or elected}
    for region in range(1, len(page.parents)):
        if page.parents[region] in kept:
            kept.add(region)
    return "\n".join(line.text for line in lines if line.region in kept)


def extract_main_text(html: Column) -> Column:
    """Main text of a column of pages; a null or empty page gives an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html.cast("string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    texts = pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
