"""The main text of web pages, without what a site repeats around it.

Menus, footers, adverts, forms, comments and the like go by their tags and
names. What a site marks in no such way gives itself away by recurring: each
container element is hashed with all that it holds, the hashes are counted per
host, and containers found on `least_pages` pages or more and on at least
`least_share` of a host's pages go too. Pages with the same text count once, so
copies of an article do not remove it. Single paragraphs of an article always
stay, and so does a container that holds most of a page's text, with all in it:
it is the article's body, met again under other headlines.

Odd input: NULL and empty pages, and pages of nothing but markup, have an empty
text. Pages without a host share one. Repeated rows are each returned. Of nested
containers that recur equally often, the outermost goes with all in it.
A page's text can change when pages of its host are added, since its templates can.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import BROADCAST_ROWS, cut, measured, read_table

LEAST_PAGES = 10
LEAST_SHARE = 0.1
#: Characters of a body on pages that mark no article; less may be a slogan.
LEAST_BODY = 100

CONTAINERS = frozenset("div section ul ol dl table aside header details figure blockquote".split())
BLOCKS = CONTAINERS | frozenset("html head body main article nav footer form dialog menu fieldset p h1 h2 h3 h4 h5 h6 "
                                "li dt dd tr td th pre hr figcaption caption summary address".split())
#: Elements that are never main text.
DROPPED = frozenset("head title script style noscript template svg iframe nav footer aside button select textarea "
                    "dialog menu object canvas audio video".split())
#: What may stand in a head; anything else begins the body.
HEAD_PARTS = frozenset("title meta link base script style noscript template".split())
VOID = frozenset("br hr img input meta link base source wbr".split())
#: Names in class, id and role that mark such elements.
DROPPED_NAMES = frozenset("ad ads advert advertisement advertising sponsored banner promo cookie cookies consent "
                          "notice sidebar nav navbar navigation menu breadcrumb breadcrumbs footer comment comments "
                          "disqus share social related newsletter subscribe popup modal masthead contentinfo "
                          "complementary search".split())
#: What may follow such a name in a longer one, as in comment-list.
NAME_ENDS = frozenset("area articles bar block body box button buttons container content form item items link links "
                      "list panel posts section signup slot unit widget wrap wrapper".split())
#: Longer names with these speak of what a layout has or lacks, as in no-sidebar.
LAYOUT_WORDS = frozenset("has hide no not with without".split())


@lru_cache(100_000)
def marks_furniture(names: str) -> bool:
    """Does one of the names (of class, id or role) say that an element is no
    main text? `ad`, `site-footer` and `comment-list` do; `related-topic` and
    `no-sidebar` do not."""
    for name in names.split():
        parts = [part.lower() for part in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if parts and LAYOUT_WORDS.isdisjoint(parts) and (
                parts[-1] in DROPPED_NAMES or parts[0] in DROPPED_NAMES and parts[-1] in NAME_ENDS):
            return True
    return False


class _Element:
    """`dropped` holds for all within; `number` is that of the start tag if only
    a name or a form drops the element, which an article in it may overrule."""

    def __init__(self, tag: str, first: int, dropped: bool, depth: int, number: int | None = None, fixed: bool = False):
        self.tag, self.first, self.dropped, self.depth = tag, first, dropped, depth
        self.number, self.fixed = number, fixed
        self.hash = xxhash.xxh64(tag)


class Page(HTMLParser):
    """`blocks` are (text, depth in article or main elements); `containers`
    are (hash, first block, end).

    If the only article is inside a form or an element named like a menu, and
    most of the text with it, that element is a wrapper and counts as any other.
    So do forms that hold most of the text of a page without an article."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self._read(html or "", frozenset())
        if self.wrappers and not any(depth for _, depth in self.blocks):
            self._spare(html, self.wrappers, 0)
        if self.forms and not any(depth for _, depth in self.blocks):
            self._spare(html, self.forms, LEAST_BODY)

    def _spare(self, html: str, numbers: set[int], least: int) -> None:
        """Drops these elements no more if they hold most of the page's text."""
        spared, outside = self.spared, self._size()
        self._read(html, spared | numbers)
        if self._size() <= max(least, 2 * outside):
            self._read(html, spared)

    def _size(self) -> int:
        return sum(len(text) for text, _ in self.blocks)

    def _read(self, html: str, spared: frozenset[int]) -> None:
        """Parses the page; start tags whose numbers are in `spared` drop nothing."""
        self.reset()
        self.spared, self.tags = spared, 0
        self.wrappers: set[int] = set()
        self.forms: set[int] = set()
        self.blocks: list[tuple[str, int]] = []
        self.containers: list[tuple[int, int, int]] = []
        self.text: list[str] = []
        self.open = [_Element("", 0, False, 0)]
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end()
        self._flush()

    def _flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((text, self.open[-1].depth))
            self.open[-1].hash.update(f"\n{text}".encode("utf-8", "replace"))
        self.text = []

    def _end(self) -> None:
        if not self.open[-1].dropped:
            self._flush()
        element = self.open.pop()
        if element.first < len(self.blocks):
            self.open[-1].hash.update(element.hash.digest())
            if element.tag in CONTAINERS:
                self.containers.append((element.hash.intdigest() - (1 << 63), element.first, len(self.blocks)))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self._end()
        top = self.open[-1]
        if tag == "br" and not top.dropped:
            self.text.append(" ")
        if tag in VOID:
            if tag == "hr" and not top.dropped:
                self._flush()
            return
        fixed = tag in DROPPED or (tag == "header" and not top.depth)
        named = tag == "form" or tag not in ("html", "body", "main") and any(
            value and name in ("class", "id", "role") and marks_furniture(value) for name, value in attrs)
        if tag == "form":
            self.forms.add(self.tags)
        named = named and self.tags not in self.spared
        if not (fixed or named or tag in BLOCKS):
            return
        if tag in BLOCKS:
            if not top.dropped:
                self._flush()
            if top.tag == "p" or top.tag == tag == "li":
                self._end()
                top = self.open[-1]
        if tag in ("article", "main") and top.dropped and not (top.fixed or named):
            self.wrappers.update(element.number for element in self.open if element.number)
        self.open.append(_Element(tag, len(self.blocks), fixed or named or top.dropped,
                                  top.depth + (tag in ("article", "main")),
                                  self.tags if named else None, fixed or top.fixed))

    def handle_endtag(self, tag: str) -> None:
        if any(element.tag == tag for element in reversed(self.open)):
            while self.open[-1].tag != tag:
                self._end()
            self._end()

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self._end()
        if not self.open[-1].dropped:
            self.text.append(data)

    def main_text(self, templates=()) -> str:
        """The blocks of the article, or of the page if it has none."""
        marked = any(depth for _, depth in self.blocks)
        sizes = [len(text) if depth or not marked else 0 for text, depth in self.blocks]
        gone, body = set(), set()
        for number, first, end in self.containers:
            if number in templates:
                size = sum(sizes[first:end])
                is_body = 2 * size > sum(sizes) and (marked or size >= LEAST_BODY)
                (body if is_body else gone).update(range(first, end))
        gone -= body
        return "\n".join(text for at, (text, depth) in enumerate(self.blocks)
                         if at not in gone and (depth or not marked))


def extract_text(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """The pages (`url`, `html`) with their main text in `text`."""
    @F.pandas_udf("struct<page: long, containers: array<long>>")
    def outline(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for htmls in batches:
            parsed = [Page(html) for html in htmls]
            yield pd.DataFrame({
                "page": [xxhash.xxh64_intdigest(page.main_text().encode("utf-8", "replace")) - (1 << 63) for page in parsed],
                "containers": [sorted({number for number, _, _ in page.containers}) for page in parsed]})

    @F.pandas_udf("string")
    def main_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, templates in batches:
            yield pd.Series([Page(html).main_text(() if own is None else set(own.tolist()))
                             for html, own in zip(htmls, templates)], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    # Every page also has the container NULL, whose count is that of the host's pages.
    seen = (pages.select(host.alias("_host"), outline("html").alias("outline"))
            .select("_host", "outline.page", F.explode(F.array_append("outline.containers", F.lit(None).cast("long")))
                    .alias("container")).distinct())
    counts = cut(seen.groupBy("_host", "container").count().where(F.col("count") >= least_pages))
    sizes = measured(counts.where("container IS NULL").select("_host", F.col("count").alias("pages")))
    templates = (counts.where("container IS NOT NULL").join(sizes, "_host")
                 .where(F.col("count") >= least_share * F.col("pages")).select("_host", "container"))
    # A host's own templates: parts of its design, not of its pages.
    templates = cut(templates)
    by_host = templates.groupBy("_host").agg(F.collect_list("container").alias("_templates"))
    if templates.count() <= BROADCAST_ROWS:
        by_host = F.broadcast(by_host)
    return (pages.join(by_host, host == F.col("_host"), "left")
            .withColumn("text", main_text("html", "_templates")).drop("_host", "_templates"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
