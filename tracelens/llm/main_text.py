"""The main text of web pages.

Pages of one site are built from one template. Each page is laid beside the
page with the nearest URL on its host that isn't a copy of it; text lines that
both have in the same order (their longest common subsequence) belong to the
template and go. Menus and adverts that change from page to page are
recognised by their markup. Where a page marks its article, all lines outside
it go. Inside, the comparison finds menus that no markup tells from the text:
shared lines made of links alone go. An author may repeat a sentence or a
heading on two pages, so shared lines of text stay there.

Pages are compared by hashes of their lines, and read a second time to leave
out what was found, so their text isn't stored in between, and is shuffled only
if very many pages have lines to leave out. Neighbours are found within ranges
of the order of URLs and across the edges of these, so a site or a single
address may have any number of pages, and the result doesn't depend on how the
table is laid out.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.llm.tables import row_key, small_side, written

#: Elements that begin and end a text line.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead
title tr ul""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
HIDDEN = frozenset("""aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template
textarea title""".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose end tag may be left out: for each start tag, what it ends if
#: that is open, and the elements beyond which it ends nothing.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
} | {part: ({"caption", "thead", "tbody", "tfoot", "tr"}, {"table"}) for part in ("thead", "tbody", "tfoot")}
TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())
#: Elements whose inside other end tags don't reach out of, and whose start doesn't end a paragraph around them.
CELLS = frozenset("table td th caption button object template".split())
ENDS_PARAGRAPH = BLOCKS - frozenset("body caption html legend option tbody td tfoot th thead title tr".split())
#: Classes, ids and roles that mark such a part as well. Only whole names count:
#: "has-sidebar" or "comments-open" say something about an article, not that it is none.
HIDDEN_NAMES = frozenset("""ad ads ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle advert adverts advertisement
advertisements advertising banner banner-ad breadcrumb breadcrumbs comment comments comment-list comments-area comments-section
complementary consent consent-banner contentinfo cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice disqus
disqus_thread footer footer-nav main-menu main-nav masthead menu menubar modal nav navbar navigation nav-menu newsletter
newsletter-signup notice page-footer popup primary-nav promo promos promoted promotion promotions related related-articles
related-links related-posts share share-buttons share-links sharing side-bar sidebar site-footer site-header site-nav skip skip-link
skip-to-content social social-links social-media social-share sponsor sponsored sponsors subscribe toolbar top-menu top-nav widget widget-area
widgets""".split())
#: Elements that such a name doesn't hide.
NEVER_HIDDEN = ARTICLE | HEADINGS | {"html", "body"}
#: Two pages are copies if lines that both have hold this part of the longer one's text.
COPY_SHARE = 0.95
SPACE = re.compile(r"\s+")
#: Host and path of a URL.
URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
#: Where a line stands: outside a marked article, in one, or in one and made of links alone, none of them in a heading.
OUTSIDE, TEXT, LINKS = "outside", "text", "links"


class TextLines(HTMLParser):
    """Collects the text lines of a page that markup doesn't hide, each with
    where it stands."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str]] = []
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
        self.parts: list[str] = []
        self.only_links = True

    def end_line(self) -> None:
        line = SPACE.sub(" ", "".join(self.parts)).strip()
        if line:
            self.lines.append((line, OUTSIDE if not self.open[-1][2] else LINKS if self.only_links else TEXT))
        self.parts, self.only_links = [], True

    def end_elements(self, names: set[str], within: frozenset[str] | set[str]) -> None:
        """Ends the outermost open element of these names inside the last one of ``within``."""
        first = next((i + 1 for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] in within), 1)
        found = next((i for i in range(first, len(self.open)) if self.open[i][0] in names), None)
        if found:
            del self.open[found:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        if tag == "br":
            self.parts.append(" ")
        if tag in ENDS_PARAGRAPH:
            self.end_elements({"p"}, CELLS)
        if tag in ENDED_BY:
            self.end_elements(*ENDED_BY[tag])
        if tag in VOID:
            return
        _, hidden, article, linked = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower().split()
        own_header = tag == "header" and any(name == "article" for name, *_ in self.open)
        hidden = hidden or tag in HIDDEN or (tag == "header" and not own_header) or (tag not in NEVER_HIDDEN and not HIDDEN_NAMES.isdisjoint(names))
        linked = tag not in HEADINGS and (linked or tag == "a" and not any(name in HEADINGS for name, *_ in self.open))
        self.open.append((tag, hidden, article or tag in ARTICLE, linked))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                if tag in BLOCKS:
                    self.end_line()
                del self.open[depth:]
                return
            if self.open[depth][0] in CELLS and tag not in TABLE_PARTS or self.open[depth][0] == "table":
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)
            self.only_links = self.only_links and (self.open[-1][3] or data.isspace())


def text_lines(html: str | None) -> list[tuple[str, str]]:
    parser = TextLines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


def common_lines(own: Sequence, other: Sequence) -> set[int]:
    """Indexes in ``own`` of a longest common subsequence of two lists of lines."""
    places: dict = {}
    for i, line in enumerate(other):
        places.setdefault(line, []).append(i)
    tails: list[int] = []  # for each length, the earliest end in ``other``
    chains: list[tuple] = []
    for i, line in enumerate(own):
        for place in reversed(places.get(line, ())):
            length = bisect_left(tails, place)
            chain = (i, chains[length - 1] if length else None)
            tails[length:length + 1], chains[length:length + 1] = [place], [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def are_copies(a: Column, b: Column) -> Column:
    """Whether two arrays of line marks (hash, size) are nearly the same text, as captures of one page are."""
    def size(marks: Column) -> Column:
        return F.aggregate(marks, F.lit(0).cast("long"), lambda s, m: s + m.size)

    return size(F.array_intersect(a, b)) >= COPY_SHARE * F.greatest(size(F.array_distinct(a)), size(F.array_distinct(b)))


def across_ranges(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """For each ``range`` of a host's rows, ``last`` of the last row of the
    nearest earlier range and ``first`` of the first row of the nearest later
    one, passing over ranges where that is null."""
    edges = rows.groupBy("range", "host").agg(F.min_by(first, "key").alias("first"), F.max_by(last, "key").alias("last"))
    host = Window.partitionBy("host").rowsBetween(Window.unboundedPreceding, -1)
    return edges.select("range", "host", F.last("last", ignorenulls=True).over(host.orderBy("range")).alias("earlier"),
                        F.last("first", ignorenulls=True).over(host.orderBy(F.desc("range"))).alias("later"))


def nearest_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (host, key, marks and others) with the ``path`` and ``marks`` of the pages ``before`` and ``after``
    each on its host, in order of ``key``, that aren't its copies. Null at the ends of a host.

    Neighbours that are copies form a stretch: the page before its first one is before all of them."""
    dealt = written(pages.repartitionByRange("host", "key").withColumn("range", F.spark_partition_id()), "page-ranges")
    part = Window.partitionBy("range", "host")
    forth, back = part.orderBy("key"), part.orderBy(F.desc("key"))
    page = F.struct(F.col("key.path").alias("path"), "marks")

    def other(beside: str) -> Column:
        return F.when(~are_copies(F.col("marks"), F.col(beside).marks), F.col(beside))

    beside = dealt.join(across_ranges(dealt, page, page), ["range", "host"]).select(
        *dealt.columns, F.coalesce(F.lag(page).over(forth), "earlier").alias("previous"), F.coalesce(F.lead(page).over(forth), "later").alias("next"))
    parted = beside.withColumns({"before": other("previous"), "after": other("next")}).select(
        *dealt.columns, F.last("before", ignorenulls=True).over(forth.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("before"),
        F.last("after", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("after"))
    return parted.join(across_ranges(parted, F.col("after"), F.col("before")), ["range", "host"]).select(
        *pages.columns, F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))


def template_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of each page's ``removable`` lines that the nearer of its two neighbours has as well."""
    for batch in batches:
        found = []
        for path, lines, removable, *near in zip(*(batch.column(c).to_pylist() for c in ("path", "lines", "removable", "before", "after"))):
            nearest = max(filter(None, near), key=lambda page: len(os.path.commonprefix([page["path"], path])), default={"lines": ()})
            found.append([i for i in sorted(common_lines(lines, nearest["lines"])) if removable[i]])
        yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(found, pa.list_(pa.int32()))], names=["page", "template"])


def main_lines(lines: list[tuple[str, str]], template: set[int]) -> list[str]:
    """The lines of a page's main text, given the places of those that belong to its site's template."""
    marked = any(place != OUTSIDE for _, place in lines)
    return [line for i, (line, place) in enumerate(lines) if i not in template and not (marked and place == OUTSIDE)]


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with column ``html`` replaced by ``text``, the main text: one
    line per block, empty if none. A column text is replaced as well.

    Every page is compared with the neighbour, in order of host, path and the
    rest of the URL, whose path shares more leading characters. Copies of the
    page are passed over; a page that has only copies on its host keeps all
    lines. The first and last page of a host have one neighbour, the only one
    none. Pages without text are nobody's neighbours. Pages with equal URLs are
    ordered by their text. Pages without a URL count as one host. Null pages
    have no text; repeated ones are kept.
    """
    others = [c for c in pages.columns if c.lower() not in (html.lower(), "text")]
    address = F.lower(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))
    path = F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))
    named = pages.select(row_key(url, html).alias("page"), address.alias("host"), path.alias("path"), F.coalesce(url, F.lit("")).alias("url"),
                         F.col(html).alias("html"))
    kind = pa.list_(pa.struct([("line", pa.string()), ("place", pa.string())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [[{"line": line, "place": place} for line, place in text_lines(page.as_py())] for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page", "host", "path", "url")), pa.array(lines, kind)],
                                             names=["page", "host", "path", "url", "lines"])

    shape = "page long, host string, path string, url string, lines array<struct<line: string, place: string>>"
    marks = F.transform("lines", lambda x: F.struct(F.xxhash64(x.line).alias("hash"), F.char_length(x.line).alias("size")))
    unmarked = F.forall("lines", lambda x: x.place == OUTSIDE)
    parsed = named.mapInArrow(parse, shape).filter(F.size("lines") > 0).select(
        "page", "host", "path", "url", marks.alias("marks"),
        F.when(unmarked, F.transform("lines", lambda x: F.lit(True))).otherwise(F.transform("lines", lambda x: x.place == LINKS)).alias("removable"))
    hashed = written(parsed.withColumn("row", F.monotonically_increasing_id()), "page-marks")
    key = F.struct("path", "url", F.xxhash64("marks").alias("text"), "row").alias("key")
    around = nearest_pages(hashed.select("page", "host", key, "marks", "removable"))
    before, after = (F.when(F.col(c).isNotNull(), F.struct(f"{c}.path", F.col(f"{c}.marks.hash").alias("lines"))).alias(c) for c in ("before", "after"))
    compared = around.select("page", "key.path", F.col("marks.hash").alias("lines"), "removable", before, after)
    template = compared.mapInArrow(template_lines, "page long, template array<int>").filter(F.size("template") > 0)
    template = small_side(written(template.dropDuplicates(["page"]), "page-templates"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(main_lines(text_lines(page.as_py()), set(places.as_py() or ())))
                     for page, places in zip(batch.column("html"), batch.column("template"))]
            yield pa.RecordBatch.from_arrays([batch.column("record"), pa.array(texts, pa.string())], names=["record", "text"])

    record = F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0).alias("_")).alias("record")
    found = pages.select(row_key(url, html).alias("page"), F.col(html).alias("html"), record).join(template, "page", "left").select("record", "html", "template")
    texts = found.mapInArrow(extract, found.select("record", F.lit("").alias("text")).schema)
    return texts.select(*[F.col("record").getField(c).alias(c) for c in others], "text")
