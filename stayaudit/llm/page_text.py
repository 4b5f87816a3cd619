"""The main text of web pages, by what a page shares with its neighbours on the same host.

Pages of a site repeat its menus, notices and credits. So each page is paired
with the page of its host whose path is nearest, the two pages' lines of text
are aligned by their longest common subsequence, and shared lines are deleted.

Markup goes before that where it is plain. Text within ``article`` or ``main`` is
the page's own, even if a neighbour quotes the same passage, and a page that has
such an element has its text nowhere else. Menus, headers, footers, sidebars,
notices, adverts, forms and comments that are marked as such go in any case,
shared or not.

A line is the text of a block element, with references decoded and runs of white
space made one space.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .neighbours import with_neighbours
from .texts import pieces

#: Elements without content.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that only format text within a line; whether they are closed doesn't matter.
FORMAT = {"a", "abbr", "b", "big", "cite", "code", "em", "font", "i", "kbd", "mark", "q", "s", "small", "strike", "strong", "sub", "sup", "tt", "u"}
#: Elements that stand in a line of text but can hold a part that isn't text of the page.
INLINE = {"button", "label", "select", "span", "td", "th", "time"}
#: Elements that never show text of their own, and those that hold what surrounds the main text.
HIDDEN = {"head", "iframe", "noscript", "object", "script", "style", "svg", "template", "title"}
AROUND = {"aside", "button", "dialog", "footer", "form", "menu", "nav", "select", "textarea"}
#: Words in an element's class, id or role that say the same.
AROUND_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer menu nav navbar navigation newsletter notice notices pagination popup promo promoted related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
OWN, LOOSE, SIDE = 2, 1, 0
#: Product of two pages' lines up to which an alignment is read off one table of bits.
TABLE = 1 << 28


class _Lines(HTMLParser):
    """Lines of a page with their zone: OWN in an article, SIDE in what surrounds it, else LOOSE."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.open: list[tuple[str, int | None]] = [("", LOOSE)]
        self.counts: Counter[str] = Counter()
        self.parts: dict[int | None, list[str]] = {}

    def end_line(self) -> None:
        for zone, parts in self.parts.items():
            if line := " ".join("".join(parts).split()):
                self.lines.append((line, zone))
        self.parts = {}

    def leave(self, tag: str) -> None:
        """Close an element, and all that were left open in it."""
        while self.counts[tag]:
            name, _ = self.open.pop()
            self.counts[name] -= 1
            if name == tag:
                break

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in FORMAT:
            return
        if tag in INLINE or tag == "br":
            self.handle_data(" ")
        else:
            self.end_line()
            if self.open[-1][0] == "p":
                self.leave("p")
        if tag in EMPTY:
            return
        if tag == self.open[-1][0] and tag in ("li", "option", "td", "tr"):
            self.leave(tag)
        zone = self.open[-1][1]
        if zone is None or tag in HIDDEN:
            zone = None
        elif zone != SIDE:
            words = {w for name, value in attrs if name in ("class", "id", "role") for w in re.split(r"[^a-z]+", (value or "").lower())}
            if tag in AROUND or words & AROUND_WORDS or any(name == "hidden" for name, _ in attrs) or tag == "header" and zone != OWN:
                zone = SIDE
            elif tag in ("article", "main"):
                zone = OWN
        self.open.append((tag, zone))
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in FORMAT:
            return
        if tag in INLINE or tag == "br":
            self.handle_data(" ")
        else:
            self.end_line()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        zone = self.open[-1][1]
        if zone is not None:
            self.parts.setdefault(zone, []).append(data)


def page_lines(html: str) -> list[tuple[str, int]]:
    """The lines of a page in order, each with its zone."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def _rows(a: Sequence, b: Sequence) -> Iterator[int]:
    """After each item of ``a``, a number whose zero bits mark where the common subsequence with ``b`` grows."""
    places: dict = {}
    for j, item in enumerate(b):
        places[item] = places.get(item, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for item in a:
        met = row & places.get(item, 0)
        row = (row + met | row - met) & full
        yield row


def shared_places(a: Sequence, b: Sequence) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    common = set(a) & set(b)
    where, b = [i for i, x in enumerate(a) if x in common], [x for x in b if x in common]
    a = [a[i] for i in where]
    if not a:
        return []
    if len(a) > 1 and len(a) * len(b) > TABLE:
        # Halve the first page; the best cut of the other one follows from both halves' lengths.
        half, ends = len(a) // 2, []
        for one, two in ((a[:half], b), (a[half:][::-1], b[::-1])):
            for row in _rows(one, two):
                pass
            sums = [0]
            for bit in reversed(f"{row:0{len(b)}b}"):
                sums.append(sums[-1] + (bit == "0"))
            ends.append(sums)
        cut = max(range(len(b) + 1), key=lambda j: ends[0][j] + ends[1][len(b) - j])
        found = [*shared_places(a[:half], b[:cut]), *(half + i for i in shared_places(a[half:], b[cut:]))]
        return [where[i] for i in found]
    rows = [(1 << len(b)) - 1, *_rows(a, b)]
    found, i, j = [], len(a), len(b)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        elif not rows[i - 1] >> j - 1 & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.append(where[i])
    return found[::-1]


def _hashes(lines: list[tuple[str, int]]) -> list[int]:
    return [xxhash.xxh64_intdigest(text) - (1 << 63) for text, _ in lines]


def main_text(html: str, neighbour: Sequence[int]) -> tuple[str, int]:
    """A page's own text, given the hashes of its neighbour's lines, and how many lines both have."""
    lines = page_lines(html)
    shared = set(shared_places(_hashes(lines), neighbour))
    marked = any(zone == OWN for _, zone in lines)
    kept = [text for i, (text, zone) in enumerate(lines) if zone == OWN or zone == LOOSE and not marked and i not in shared]
    return "\n\n".join(kept), len(shared)


def nearest_pages(pages: DataFrame, id: str) -> DataFrame:
    """For each (host, path), the id ``near`` of a page at the nearest other path of the host.

    That is the path before or after it in alphabetical order, whichever has
    more leading characters in common.
    """
    paths = pages.where("host is not null").groupBy("host", "path").agg(F.min(id).alias("near"))
    alike = lambda other: F.when(F.col(f"{other}.host") == F.col("host"), F.array_position(
        F.zip_with(F.split("path", ""), F.split(f"{other}.path", ""), lambda a, b: a.eqNullSafe(b)), False))
    placed = with_neighbours(paths, ["host", "path", "near"]).select("host", "path", "before", "after", alike("before").alias("_b"), alike("after").alias("_a"))
    after = F.col("_b").isNull() | (F.col("_a") > F.col("_b"))
    return placed.select("host", "path", F.when(after, F.when(F.col("_a").isNotNull(), F.col("after.near"))).otherwise(F.col("before.near")).alias("near")).where("near is not null")


def extract_main_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: ``id``, ``url``, ``text``, ``n_chars`` and ``shared_lines``.

    Blocks are joined by an empty line. ``shared_lines`` counts the lines, menus
    included, that the page has in common with its nearest neighbour. A page
    without a readable URL, or alone on its host, has no neighbour; pages of one
    path are versions of one page and aren't compared. A null page is an empty
    one. Repeated rows come back as often; of an id's rows, the smallest page
    stands for it as a neighbour.
    """
    parts = lambda n: F.nullif(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)([^?#]*)", n), F.lit(""))
    rows = pages.select(F.col(id).alias("_id"), F.col(url).alias("_url"), F.col(html).alias("_html"), F.lower(parts(1)).alias("host"), F.coalesce(parts(2), F.lit("/")).alias("path"))
    kind = rows.schema["_id"].dataType.simpleString()

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_hashes(page_lines(page or "")) for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.list_(pa.int64()))], names=["near", "lines"])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).fill_null("").to_pylist()
            for part in pieces(texts):
                own = batch.slice(part.start, part.stop - part.start)
                made = [main_text(page, near or ()) for page, near in zip(texts[part], own.column(3).to_pylist())]
                columns = [[text for text, _ in made], [len(text) for text, _ in made], [shared for _, shared in made]]
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), *map(pa.array, columns, (pa.string(), pa.int64(), pa.int64()))], names=names)

    names = [id, url, "text", "n_chars", "shared_lines"]
    lines = rows.where("host is not null").select("_id", "_html").mapInArrow(hashed, f"near {kind}, lines array<bigint>").groupBy("near").agg(F.min("lines").alias("lines"))
    wanted = nearest_pages(rows.select("_id", "host", "path"), "_id").join(lines, "near").select("host", "path", "lines")
    return rows.join(wanted, ["host", "path"], "left").select("_id", "_url", "_html", "lines").mapInArrow(extract, f"`{id}` {kind}, `{url}` string, text string, n_chars long, shared_lines long")
