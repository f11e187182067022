"""Main text of web pages.

The text lines of every page are compared with those of another page of the same
host, the nearest by URL that is no copy or near copy: lines of the longest common
subsequence belong to the site. In pages without an article or main element, or
with most text outside it, they are deleted. An article is kept whole, since
articles repeat passages of each other; its lines that the other page has too
are numbered. Menus, footers, adverts, forms and the like are left out by their
markup before.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import text_session, written
from starloom.llm.urls import host_and_path

#: Elements without text of the page's own.
CHROME = set("head script style noscript template nav header footer aside form button select textarea svg iframe object dialog menu".split())
#: Words of class, id or role that mark the same.
CHROME_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header menu nav navbar navigation "
    "newsletter notice popup promo related search share sidebar social sponsored subscribe complementary contentinfo".split()
)
#: The words that count for elements which usually hold text of the page's own.
SECTION_WORDS = {"comment", "comments", "ad", "ads", "advert", "related", "sidebar"}
#: Names that start so tell what a page has or lacks, not what the element is.
STATE = re.compile("(has|no|with|without|is)[^a-z0-9]")
ARTICLE = {"article", "main"}
#: Elements that are followed to their end tag, since they can be chrome or hold the article.
CONTAINERS = CHROME | ARTICLE | set("div section ul ol dl table figure body html".split())
#: Elements that neither start nor end a line of text.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Pages are near copies if they share this part of the longer one's words.
ALIKE = 0.9

#: What the comparison adds to a page's id and URL, for Spark and for Arrow.
COMPARED = "article boolean, host string, task int, lines array<string>, text string, shared array<int>, starts array<array<string>>, ends array<array<string>>"
LINES = pa.list_(pa.string())
COMPARED_FIELDS = {
    "article": pa.bool_(), "host": pa.string(), "task": pa.int32(), "lines": LINES, "text": pa.string(), "shared": pa.list_(pa.int32()),
    "starts": pa.list_(LINES), "ends": pa.list_(LINES),
}


def chrome_words(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """Words of an element's class, id or role that mark it as chrome."""
    if tag in ("body", "html"):
        return set()
    names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split() if not STATE.match(name)]
    return {word for name in names for word in re.split(r"[^a-z0-9]+", name)} & (SECTION_WORDS if tag in ARTICLE | {"section"} else CHROME_WORDS)


@dataclass(frozen=True)
class Element:
    """An open element, and where it stands.

    ``wrapped`` elements stand in one that only its name makes chrome; it may
    turn out to hold the article.
    """

    tag: str = ""
    chrome: bool = False
    wrapped: bool = False
    article: bool = False


class PageParser(HTMLParser):
    """Collects the lines of a page that are not chrome, and says which belong to an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.parts: list[str] = []
        self.lines: list[tuple[str, Element]] = []

    @property
    def within(self) -> Element:
        return self.open[-1] if self.open else Element()

    def line_end(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text and not self.within.chrome and (self.within.article or not self.within.wrapped):
            self.lines.append((text, self.within))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag in ("br", "img", "wbr"):
                self.parts.append(" " if tag == "br" else "")
            return
        self.line_end()
        if tag in EMPTY or tag not in CONTAINERS:
            return
        if tag == "body":
            self.open = [o for o in self.open if o.tag != "head"]
        outer, words = self.within, chrome_words(tag, attrs)
        # In a wrapped article, what is named as chrome is chrome, as are readers' comments anywhere.
        chrome = outer.chrome or tag in CHROME or bool(words & ({"comment", "comments"} if not outer.article else CHROME_WORDS))
        self.open.append(Element(tag, chrome, outer.wrapped or bool(words), outer.article or tag in ARTICLE))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        before = len(self.open)
        self.handle_starttag(tag, attrs)
        del self.open[before:]

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self.line_end()
        if any(o.tag == tag for o in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.within.chrome:
            self.parts.append(data)


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """(lines of text, whether markup has decided that they are the page's own)."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    parser.line_end()
    plain = [text for text, element in parser.lines if not element.wrapped]
    inside = [text for text, element in parser.lines if element.article and not element.wrapped]
    if not inside:
        inside = [text for text, element in parser.lines if element.article]
    elsewhere = [text for text, element in parser.lines if not element.article]
    if inside and sum(map(len, inside)) >= sum(map(len, elsewhere)):
        return inside, True
    return plain, not plain


def shared_lines(mine: list[str], other: list[str]) -> set[int]:
    """Positions in ``mine`` of a longest common subsequence with ``other``.

    Every bit of a row says whether the common length stays the same at that
    line, so a whole row is updated by one addition. Lines that only one page
    has are left out before.
    """
    both = set(mine).intersection(other)
    places = [k for k, line in enumerate(mine) if line in both]
    mine, other = [mine[k] for k in places], [line for line in other if line in both]
    where: dict[str, int] = {}
    for k, line in enumerate(mine):
        where[line] = where.get(line, 0) | 1 << k
    full = (1 << len(mine)) - 1
    row, rows = full, []
    for line in other:
        match = row & where.get(line, 0)
        row = ((row + match) | (row - match)) & full
        rows.append(row)
    found, i, j = set(), len(rows), len(mine)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> (j - 1) & 1:
            j -= 1
            found.add(places[j])
    return found


def alike(mine: list[str], other: list[str]) -> bool:
    """Whether two pages are copies or near copies of each other."""
    if mine == other:
        return True
    a, b = ([word for line in lines for word in line.split()] for lines in (mine, other))
    needed = ALIKE * max(len(a), len(b))
    return min(len(a), len(b)) >= needed and (Counter(a) & Counter(b)).total() >= needed


def unlike(page: list[str], near: list[list[str]]) -> list[list[str]]:
    """The first of the pages ``near`` that has lines and is no copy of ``page``, in a list; else an empty one."""
    return next(([other] for other in near if other and not alike(page, other)), [])


def own_text(page: list[str], other: list[list[str]], article: bool) -> tuple[str, list[int]]:
    """The page's text, and which of its lines the other page has too: none unless it is an article."""
    shared = shared_lines(page, other[0]) if other else set()
    if article:
        return "\n\n".join(page), sorted(shared)
    return "\n\n".join(line for k, line in enumerate(page) if k not in shared), []


def packed(lines: list[str]) -> bytes:
    """Lines, which hold no line ends, as they go through the shuffle."""
    return zlib.compress("\n".join(lines).encode(), 1)


def unpacked(lines: bytes) -> list[str]:
    text = zlib.decompress(lines).decode()
    return text.split("\n") if text else []


def compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of pages that come ordered by kind (article or not), host and URL.

    Pages before the first two unlike ones of a host keep their lines for later.
    A row without a page ends each host: its first page here and the first one
    unlike it (``starts``) and, for the last host, which the next task may go on
    with, its last page and the last one unlike that (``ends``).
    """
    task, host, starts, ends = TaskContext.get().partitionId(), (None, None), [], []
    for batch in batches:
        rows, stops = [], []
        for article, name, lines in zip(*(batch.column(c).to_pylist() for c in ("article", "host", "packed"))):
            page = unpacked(lines)
            if (article, name) != host:
                if starts:
                    stops.append((*host, task, None, None, None, starts, []))
                host, starts, ends = (article, name), [page], []
            other = unlike(page, ends)
            if other and len(starts) == 1:
                starts = starts + unlike(starts[0], [page])
            rows.append((*host, task, None, *own_text(page, other, article), None, None) if other else (*host, task, page, None, None, None, None))
            ends = [page, *other]
        pages = [batch.column("id"), batch.column("url")]
        yield compared_rows(pages, rows)
        yield compared_rows([pa.nulls(len(stops), c.type) for c in pages], stops)
    if starts:
        yield compared_rows([pa.nulls(1, c.type) for c in pages], [(*host, task, None, None, None, starts, ends)])


def compared_rows(pages: list[pa.Array], rows: list[tuple]) -> pa.RecordBatch:
    added = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(COMPARED_FIELDS.values())]
    return pa.RecordBatch.from_arrays([*pages, *added], names=["id", "url", *COMPARED_FIELDS])


def compare_across_tasks(host: pd.DataFrame) -> pd.DataFrame:
    """For each task's first pages of a host, the nearest page unlike them: an earlier one, else a later one."""
    host = host.sort_values("task")
    starts, ends = ([[list(page) for page in pages] for pages in host[c]] for c in ("starts", "ends"))
    earlier, later, near = [], [], []
    for first, last in zip(starts, ends):
        earlier.append(unlike(first[0], near))
        near = last if len(last) != 1 else last + unlike(last[0], near)
    near = []
    for first in reversed(starts):
        later.append(first[1:] or unlike(first[0], near))
        near = [first[0], *later[-1]]
    return pd.DataFrame({"article": host["article"], "host": host["host"], "task": host["task"], "other": [a or b for a, b in zip(earlier, reversed(later))]})


def compared(pages: DataFrame) -> DataFrame:
    """(id, url, text, shared) of pages (id, url, article, host, path, packed), each compared with the nearest page unlike it."""
    # The row number lets repeated rows be dealt over several tasks.
    order = ["article", "host", "path", "id", "row"]
    sorted_ = pages.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("id", "url"))
    rows = written(sorted_.drop("path", "row").mapInArrow(compare_in_order, f"{kinds}, {COMPARED}"), "page-order", compression="zstd")
    host = ["article", "host"]
    others = rows.where("starts is not null").select(*host, "task", "starts", "ends").groupBy(*host).applyInPandas(
        compare_across_tasks, "article boolean, host string, task int, other array<array<string>>"
    )

    @F.pandas_udf("text string, shared array<int>")
    def own(lines: pd.Series, others: pd.Series, article: pd.Series) -> pd.DataFrame:
        texts = []
        for page, near, whole in zip(map(list, lines), others, article):
            texts.append(own_text(page, unlike(page, [list(other) for other in near]), whole))
        return pd.DataFrame(texts, columns=["text", "shared"])

    first = rows.where("lines is not null").join(others, [*host, "task"]).select("id", "url", own("lines", "other", "article").alias("own"))
    return rows.where("text is not null").select("id", "url", "text", "shared").union(first.select("id", "url", "own.*"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars, shared) for every page; text is empty if none is found.

    Lines are joined by two line ends. Null and empty pages give an empty text,
    as do pages without an article whose lines all occur in a longer, different
    page next to them. If a host has nothing but copies of one page, they keep
    all lines. ``shared`` numbers, from 0, the lines of an article that also
    stand in the article next to it. Pages with an article are compared with each
    other, as are pages without one. Repeated rows get the same text. Other
    columns are not used.
    """
    text_session(pages.sparkSession)

    @F.pandas_udf("packed binary, article boolean")
    def lines(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(packed(found), article) for found, article in map(page_lines, html)], columns=["packed", "article"])

    host, path = host_and_path(F.col(url_col))
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"), lines(html_col).alias("page"))
    return compared(read.select("id", "url", "host", "path", "page.*")).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"), "shared"
    )
