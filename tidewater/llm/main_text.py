"""The main text of web pages, found by how much text there is to each tag."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_source

# Elements that start and end a line of text; all others are markup within one.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
thead title tr ul""".split())
# Of these, the ones that group lines and whose end tags can be relied on.
GROUPS = frozenset("article aside blockquote body details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
NEVER_SHOWN = frozenset("script style noscript template head title textarea select button iframe object svg canvas".split())
BESIDE_ARTICLE = frozenset("nav aside footer form menu dialog".split())
ARTICLE = frozenset(["article", "main"])
# Parts of class names and ids that mark what stands beside an article.
BESIDE_CUES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer
menu modal nav navbar navigation newsletter notice notices popup promo related share sidebar social sponsor sponsored subscribe toolbar widget""".split())
HEADER_CUES = frozenset(["header", "masthead"])

SPREAD = 2.0  # lines over which the ratio is smoothed
LINK_SHARE = 0.5


class PageLines(HTMLParser):
    """Lines of a page, each with its group, its tags, its link text and whether it stands beside the article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.groups = [("", -1, False)]  # name, parent, beside the article
        self.open = [0]
        self.hidden, self.links, self.beside = None, 0, False
        self.lines, self.pieces, self.tags, self.linked = [], [], 0, 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append((text, self.open[-1], self.tags, self.linked, self.beside or self.groups[self.open[-1]][2]))
            self.tags = 0
        self.pieces, self.linked, self.beside = [], 0, False

    def stands_beside(self, tag: str, attrs: list) -> bool:
        cues = {part for name, value in attrs if name in ("class", "id", "role") for part in re.split("[^a-z]+", (value or "").lower())}
        in_article = any(self.groups[g][0] in ARTICLE for g in self.open)
        header = not in_article and (tag == "header" or cues & HEADER_CUES)
        return tag in BESIDE_ARTICLE or bool(header) or bool(tag not in ARTICLE | {"body"} and cues & BESIDE_CUES) or any(name == "hidden" for name, _ in attrs)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden and (self.hidden, tag) != ("head", "body"):
            return
        self.hidden = None
        if tag in NEVER_SHOWN:
            self.hidden = tag
            return
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.pieces.append(" ")
        self.tags += 1
        self.links += tag == "a"
        if tag in GROUPS:
            parent = self.open[-1]
            self.groups.append((tag, parent, self.groups[parent][2] or self.stands_beside(tag, attrs)))
            self.open.append(len(self.groups) - 1)
        elif tag in BLOCKS:
            self.beside = self.stands_beside(tag, attrs)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if self.hidden == tag:
            self.hidden = None

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = None if self.hidden == tag else self.hidden
            return
        if tag in BLOCKS:
            self.end_line()
        self.links = max(self.links - 1, 0) if tag == "a" else self.links
        names = [self.groups[g][0] for g in self.open]
        if tag in GROUPS and tag in names:
            del self.open[len(names) - 1 - names[::-1].index(tag):]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            self.linked += len(data.strip()) if self.links else 0


def smoothed(values: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Each value averaged with its neighbours by a Gaussian; the ends count only the neighbours they have."""
    reach = int(3 * spread)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    middle = slice(reach, reach + len(values))
    return np.convolve(values, kernel)[middle] / np.convolve(np.ones(len(values)), kernel)[middle]


def main_text(html: str) -> str:
    """The article of a page, its lines joined by line breaks; empty if it has none.

    Lines whose smoothed ratio of text to tags is above the spread of all ratios are
    content. The article is the innermost part of the page that holds all of these,
    without the menus, notices, adverts, forms and comments in it.
    """
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    beside = np.array([line[4] for line in page.lines], bool)
    if beside.all():
        return ""
    lines = [line for line in page.lines if not line[4]]
    ratio = smoothed(np.array([0.0 if is_beside else len(text) / max(tags, 1) for text, _, tags, _, is_beside in page.lines]))[~beside]
    content = ratio >= min(ratio.std(), ratio.max())
    shared = None
    for group in {line[1] for line, is_content in zip(lines, content) if is_content}:
        around = []
        while group >= 0:
            around.append(group)
            group = page.groups[group][1]
        shared = around if shared is None else [g for g in shared if g in set(around)]
    inside = {shared[0]}
    for number, (_, parent, _) in enumerate(page.groups):
        if parent in inside:
            inside.add(number)
    is_menu = lambda text, linked, is_content: not is_content and linked > LINK_SHARE * len(text)
    return "\n".join(text for (text, group, _, linked, _), is_content in zip(lines, content)
                     if group in inside and not is_menu(text, linked, is_content))


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length; a null page counts as empty."""

    @F.arrow_udf("string")
    def page_text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    pages = read_source(spark, data_dir, "pages").select("page_id", "url", page_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
