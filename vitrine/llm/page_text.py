"""Main text of web pages by comparing each page with its neighbour by URL.

Pages of one host share menus, notices and footers.  Pages are sorted by host and
path, and each is compared with the nearest one that is no copy of it: its text
lines are aligned with that page's by their longest common subsequence, and shared
lines go.  Lines of an article that its own markup names are left out of the
comparison, since two articles may quote the same passage.  Text whose markup names
it as a menu, an advert and the like goes too, which catches what only one page has;
such a name around the page's main part counts for nothing.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from vitrine.llm.batches import SLICE_ROWS
from vitrine.llm.sizes import hint_by_size
from vitrine.llm.url_lists import host_of

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol"
    " p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never article text.
ASIDE = frozenset(
    "aside button dialog footer head iframe menu nav noscript object script select style svg"
    " template textarea title".split()
)
ARTICLE = frozenset(["article", "main"])
#: Words of a class, id or role that mark an element as no part of the article.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs complementary contentinfo cookie"
    " cookies footer masthead menu nav navbar navigation newsletter notice notices popup promo promoted"
    " related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
COMMENT_MARKS = frozenset("comment comments disqus replies responses".split())
#: A name that starts so tells how a page is laid out or filed, not what the element is.
LAYOUT = frozenset("category format has layout no tag with without".split())
#: Elements that end a paragraph left open, unless it lies outside one of ``HOLDERS``.
ENDS_PARAGRAPH = BLOCKS - frozenset("body caption head html legend summary tbody td tfoot th thead title tr".split())
HOLDERS = ("td", "th", "caption", "button", "object", "template")
#: What a start tag closes where the page leaves the end tag out, and the elements it does not reach beyond.
CLOSES = {
    "li": ("li", "ol ul menu article main td th"),
    "dt": ("dt dd", "dl article main td th"),
    "dd": ("dt dd", "dl article main td th"),
    "option": ("option", "select datalist"),
    "optgroup": ("option optgroup", "select"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "tr": ("td th tr caption", "table"),
    "thead": ("td th tr thead tbody tfoot caption", "table"),
    "tbody": ("td th tr thead tbody tfoot caption", "table"),
    "tfoot": ("td th tr thead tbody tfoot caption", "table"),
}
CLOSES = {tag: (closed.split(), within.split()) for tag, (closed, within) in CLOSES.items()}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")
TAG_START = re.compile("<[A-Za-z/!?]")

HOST_PAGES = 1_000  # larger hosts are compared in random parts of about this size
COPY = 0.8  # share of a page's text that also stands in a page it is a copy of
RECENT = 4  # different pages remembered while looking for a neighbour


class Line(NamedTuple):
    text: str
    article: bool  # inside an article or main element


class _Element:
    """An element of a page; ``size`` is the length of the text in it that may belong to an article."""

    __slots__ = ("tag", "parent", "article", "aside", "mark", "size", "main")

    def __init__(self, tag: str, parent: _Element | None, mark: str) -> None:
        self.tag, self.parent, self.mark = tag, parent, mark
        self.article = tag in ARTICLE or parent is not None and parent.article
        self.aside = tag in ASIDE or parent is not None and parent.aside
        self.size = 0
        self.main = 0  # 2: holds the page's first main heading, 1: its first article


def _mark(tag: str, names: str) -> str:
    """What the name of an element says that it is: ``comments``, ``other`` or nothing."""
    found = "other" if tag == "form" else ""
    for name in names.split():
        words = [w.lower() for w in NAME_PARTS.findall(name)]
        if words and words[0] not in LAYOUT:
            if not COMMENT_MARKS.isdisjoint(words):
                return "comments"
            if not MARKS.isdisjoint(words):
                found = "other"
    return found


class _Lines(HTMLParser):
    """Collects the text of blocks as lines, in pieces that know the element they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Element("", None, "")
        self.elements = [self.root]
        self.open: list[_Element] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # of each tag in ``open``
        self.pieces: list[tuple[str, _Element]] = []
        self.lines: list[list[tuple[str, _Element]]] = []

    def end_line(self) -> None:
        if self.pieces:
            self.lines.append(self.pieces)
            self.pieces = []

    def innermost(self, tag: str) -> int:
        """Place of the last open element of a tag, -1 if there is none."""
        places = self.places.get(tag)
        return places[-1] if places else -1

    def close_from(self, place: int) -> None:
        """Closes the element at ``place`` and all within it."""
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        if tag in ENDS_PARAGRAPH:
            paragraph = self.innermost("p")
            if paragraph > max(map(self.innermost, HOLDERS)):
                self.close_from(paragraph)
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        if tag in CLOSES:
            closed, within = CLOSES[tag]
            edge = max(map(self.innermost, within))
            ended = [k for k in map(self.innermost, closed) if k > edge]
            if ended:
                self.close_from(min(ended))
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        parent = self.open[-1] if self.open else self.root
        element = _Element(tag, parent, "" if tag in ("body", "html") else _mark(tag, names))
        if tag == "header" and not parent.article:
            element.aside = True
        self.places[tag].append(len(self.open))
        self.open.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        place = self.innermost(tag)
        if place >= 0:
            self.close_from(place)

    def handle_data(self, data: str) -> None:
        element = self.open[-1] if self.open else self.root
        if not element.aside:
            self.pieces.append((data, element))
            element.size += len(data) if data.strip() else 0


def _drop_marked(elements: list[_Element]) -> None:
    """Turn marks into ``aside``, but for those around the main part of the page.

    That is an element with most of the page's text that also holds its first main
    heading or, other than comments, its first article; or one outside which there is no text.
    """
    for main, tags in ((1, ARTICLE), (2, ("h1",))):
        if first := next((e for e in elements if e.tag in tags and not e.aside), None):
            first.main = main
    for element in reversed(elements[1:]):  # what an element holds comes after it
        element.parent.size += element.size
        if element.mark != "comments" or element.main == 2:
            element.parent.main = max(element.parent.main, element.main)
    most = elements[0].size
    for element in elements[1:]:
        holds_main = element.main >= (2 if element.mark == "comments" else 1)
        main_part = holds_main and 2 * element.size > most or element.size == most
        element.aside |= element.parent.aside or bool(element.mark) and not main_part


def page_lines(html: str | None) -> list[Line]:
    """The text lines of a page in order, without those that its markup rules out."""
    html = html or ""
    last = html.rfind("<")
    if last >= 0 and html.find(">", last) < 0 and TAG_START.match(html, last):
        html = html[:last]  # a tag that the page breaks off in
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    _drop_marked(parser.elements)
    lines = []
    for pieces in parser.lines:
        kept = [(text, element) for text, element in pieces if not element.aside]
        if text := SPACE.sub(" ", "".join(text for text, _ in kept)).strip():
            lines.append(Line(text, kept[0][1].article))
    return lines


def _prefix_lengths(a: list[str], b: list[str]) -> list[int]:
    """Length of the longest common subsequence of ``a`` and every prefix of ``b``."""
    places: dict[str, int] = defaultdict(int)
    for k, line in enumerate(b):
        places[line] |= 1 << k
    full = (1 << len(b)) - 1
    rest = full  # a zero bit is a place where the length grows
    for line in a:
        same = rest & places.get(line, 0)
        rest = ((rest + same) | (rest - same)) & full
    lengths = [0]
    for bit in reversed(f"{rest:0{len(b)}b}" if b else ""):
        lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def shared_places(a: list[str], b: list[str], offset: int = 0) -> Iterator[int]:
    """Places in ``a`` of one longest common subsequence with ``b``.

    Halves ``a`` and cuts ``b`` where the two halves share most, so that memory
    grows with the length of a page and not with its square.
    """
    common = 0
    while common < min(len(a), len(b)) and a[common] == b[common]:
        yield offset + common
        common += 1
    a, b, offset = a[common:], b[common:], offset + common
    if not a or not b:
        return
    if len(a) == 1:
        if a[0] in b:
            yield offset
        return
    half = len(a) // 2
    left = _prefix_lengths(a[:half], b)
    right = _prefix_lengths(a[half:][::-1], b[::-1])[::-1]
    cut = max(range(len(b) + 1), key=lambda k: left[k] + right[k])
    yield from shared_places(a[:half], b[:cut], offset)
    yield from shared_places(a[half:], b[cut:], offset + half)


def main_text(lines: list[Line], neighbour: list[Line]) -> str:
    """The lines of a page that are its own and belong to the article, joined by newlines.

    If articles that the markup names hold less text than the rest of the page, they
    are teasers, and the rest is the article.
    """
    free = [k for k, line in enumerate(lines) if not line.article]
    other = [line.text for line in neighbour if not line.article]
    shared = {free[k] for k in shared_places([lines[k].text for k in free], other)}
    own = [line for k, line in enumerate(lines) if k not in shared] or lines
    named = sum(len(line.text) if line.article else -len(line.text) for line in own) >= 0
    if any(line.article for line in own):
        own = [line for line in own if line.article == named]
    return "\n".join(line.text for line in own)


def is_copy(lines: list[Line], other: list[Line]) -> bool:
    """Whether most text of a page also stands in another one."""
    known = {line.text for line in other}
    same = sum(len(line.text) for line in lines if line.text in known)
    return same >= COPY * sum(len(line.text) for line in lines)


class _Host:
    """Finds for every page of a host, given by URL, the nearest one that is no copy of it."""

    def __init__(self) -> None:
        self.recent: deque[list[Line]] = deque(maxlen=RECENT)  # each different from the one before
        self.waiting: list[tuple[dict, list[Line]]] = []  # only copies came before them

    def add(self, row: dict, lines: list[Line]) -> Iterator[tuple[dict, str]]:
        """Texts that are known once this page is."""
        if not lines:
            yield row, ""
            return
        if not self.recent or not is_copy(lines, self.recent[-1]):
            waiting, self.waiting = self.waiting, []
            for page in waiting:
                if is_copy(page[1], lines):
                    self.waiting.append(page)
                else:
                    yield page[0], main_text(page[1], lines)
            self.recent.append(lines)
        near = next((other for other in reversed(self.recent) if not is_copy(lines, other)), None)
        if near is None:
            self.waiting.append((row, lines))
        else:
            yield row, main_text(lines, near)

    def finish(self) -> Iterator[tuple[dict, str]]:
        """Texts of pages that have only copies beside them."""
        for row, lines in self.waiting:
            yield row, main_text(lines, [])


def page_texts(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per page: id, URL, the main ``text`` and ``n_chars``, its length.

    A page is compared with the nearest different one before it on its host, or else
    after it; a page that has only copies beside it keeps all lines that its markup
    does not rule out.  A host of many pages is dealt into parts at random, by page, so
    that no task gets it whole, and the parts don't depend on the cluster.  Pages
    without a host are neighbours among themselves.  A null page counts as empty and
    has an empty text.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")
    ).withColumns({
        "host": F.coalesce(host_of(F.col("url")), F.lit("")),
        "path": F.regexp_extract("url", r"//[^/?#]*([^#]*)", 1),
    })
    large = rows.groupBy("host").count().where(F.col("count") > HOST_PAGES)
    large = large.select("host", F.ceil(F.col("count") / HOST_PAGES).alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("path", "id"), F.col("parts")), F.lit(0))
    dealt = rows.join(hint_by_size(large), "host", "left").withColumn("part", part)
    kind = rows.schema["id"].dataType.simpleString()
    result = rows.select("id", "url", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    arrow = to_arrow_schema(result)

    def batch_of(found: list[tuple[dict, str]]) -> pa.RecordBatch:
        done = [{"id": row["id"], "url": row["url"], "text": text, "n_chars": len(text)} for row, text in found]
        return pa.RecordBatch.from_pylist(done, schema=arrow)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, host = None, _Host()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                found = []
                for row in batch.slice(start, SLICE_ROWS).to_pylist():
                    lines = page_lines(row.pop("html"))
                    if at != (at := (row["host"], row["part"])):
                        found.extend(host.finish())
                        host = _Host()
                    found.extend(host.add(row, lines))
                yield batch_of(found)
        yield batch_of(list(host.finish()))

    order = ["host", "part", "path", "id", "html"]
    dealt = dealt.repartition("host", "part").sortWithinPartitions(*order)
    schema = f"id {kind}, url string, text string, n_chars long"
    return dealt.select("id", "url", "host", "part", "html").mapInArrow(extract, schema).withColumnRenamed("id", id_col)
