"""The main text of web pages: structure first, then the lines a page shares with its neighbour.

Pages are ordered by host, URL path and query, so pages of one section of a site lie next to each other. A
page's blocks of text are aligned with those of the nearest page by their longest common subsequence,
and shared blocks are deleted as part of the site's template. What a page marks as its article is exempt,
because articles quote and repeat each other; menus, adverts and other marked parts go in any case, even
where their text differs from page to page.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.frames import use_small_batches
from tablesync.sources.tables import load_table

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
#: Comments, elements whose content is no text, tags, declarations, and a tag that the page's end cut off.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object|math)\b{_ATTRIBUTES}>"
    rf".*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>"
    rf"|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|<\Z",
    re.IGNORECASE | re.DOTALL,
)
_HINTED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

#: Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre "
    "section select summary table tbody tfoot thead tr ul".split()
)
#: Elements that hold no main text.
ASIDES = set("aside button dialog footer form head menu nav select".split())
#: Words in a class, id or role that mark a part as none of the main text.
ASIDE_HINTS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar "
    "navigation newsletter notice notices popup promo promotion related replies reply search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
MAIN = {"article", "main"}
#: Words in a name that make it tell how a page is laid out, as in "has-comments" or "with-sidebar".
LAYOUT_HINTS = set("has with without no is hide show hidden open closed enabled disabled layout".split())
#: What only the article has: a part with this inside is a frame around it, whatever its name.
_ARTICLE_INSIDE = re.compile(r"<(?:main|h1|article(?![^>]*comment))\b", re.IGNORECASE)
#: An open element of these kinds ends where the next block begins, even without its end tag.
_UNCLOSED = {"p", "li", "dt", "dd", "option", "tr"}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())


@dataclass
class Block:
    text: str
    main: bool


def _is_hinted(attributes: str) -> bool:
    """Whether one of the element's names, taken as a whole, says that it holds none of the main text."""
    for name in " ".join(_HINTED.findall(attributes)).lower().replace('"', " ").replace("'", " ").split():
        words = set(re.split(r"[^a-z]+", name))
        if words & ASIDE_HINTS and not words & LAYOUT_HINTS:
            return True
    return False


def blocks(page: str, frames: frozenset[int] = frozenset()) -> list[Block]:
    """The page's blocks of text outside marked asides, in page order, and whether the article has them.

    An element named like an aside that turns out to hold the article's heading is no aside. It is added to
    ``frames``, the places of such elements, and the page is read again.
    """
    found: list[Block] = []
    parts: list[str] = []
    skipped, depth, main = "", 0, 0  # the aside we are in and how deep; how many articles are open
    at, hinted = 0, -1  # where the aside begins if only its name marks it

    def end_block() -> None:
        # References are decoded before white space is joined, as they can stand for white space.
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append(Block(text, main > 0))

    for mark in _MARKUP.finditer(page):
        if not skipped:
            parts.append(page[at : mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        opens = not mark["close"]
        if skipped in _UNCLOSED and tag in BLOCKS and (opens or tag != skipped):
            skipped = ""
        if skipped:
            if tag == skipped:
                depth += 1 if opens else -1
                skipped = skipped if depth else ""
                if not skipped and hinted >= 0 and _ARTICLE_INSIDE.search(page, hinted, at):
                    return blocks(page, frames | {hinted})
            continue
        if tag in BLOCKS:
            end_block()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if tag in MAIN:
            main = max(main + (1 if opens else -1), 0)
        elif opens and (tag in ASIDES or (tag == "header" and not main)):
            skipped, depth, hinted = tag, 1, -1
        elif opens and tag not in _VOID and tag not in ("html", "body") and at not in frames:
            if mark["attributes"] and _is_hinted(mark["attributes"]):
                skipped, depth, hinted = tag, 1, at
    if skipped and hinted >= 0 and _ARTICLE_INSIDE.search(page, hinted):
        return blocks(page, frames | {hinted})
    if not skipped:
        parts.append(page[at:])
    end_block()
    return found


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Which ``lines`` are in the longest common subsequence with ``other``.

    The k-th copy of a repeated line only meets the other's k-th copy, so each line has one partner at
    most and the subsequence is the longest increasing run of partners.
    """

    def numbered(texts: list[str]) -> list[tuple[str, int]]:
        seen: Counter[str] = Counter()
        out = []
        for text in texts:
            out.append((text, seen[text]))
            seen[text] += 1
        return out

    place = {line: i for i, line in enumerate(numbered(other))}
    tails: list[int] = []  # the smallest partner that ends an increasing run of each length
    ends: list[int] = []
    before: dict[int, int] = {}
    for i, line in enumerate(numbered(lines)):
        if (partner := place.get(line)) is not None:
            length = bisect_left(tails, partner)
            tails[length : length + 1] = [partner]
            ends[length : length + 1] = [i]
            before[i] = ends[length - 1] if length else -1
    shared, i = set(), ends[-1] if ends else -1
    while i >= 0:
        shared.add(i)
        i = before[i]
    return shared


def main_text(own: list[Block], neighbour: list[Block] | None) -> str:
    """The blocks of the article, or without one those that the neighbouring page doesn't share."""
    marked = any(b.main for b in own)
    shared = set()
    if neighbour is not None and not marked:
        shared = shared_lines([b.text for b in own], [b.text for b in neighbour])
    return "\n".join(b.text for i, b in enumerate(own) if (b.main if marked else i not in shared))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page against the one before it of the same host, a host's first page against its second."""

    def pages() -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "host", "html")), strict=True):
                page_id, url, host, page = (x.as_py() for x in row)
                yield (page_id, url), host, blocks(page)

    def texts() -> Iterator[tuple]:
        at = None
        current = other = None  # the latest page, and the latest one before it with another text
        waiting: list[tuple] = []  # the host's first pages, until one with another text comes
        for key, host, own in pages():
            if host != at or own != current:
                same_host = host == at
                other = current if same_host else None
                yield from ((k, main_text(b, own if same_host else None)) for k, b in waiting)
                waiting = []
            at, current = host, own
            if other is None:
                waiting.append((key, own))
            else:
                yield key, main_text(own, other)
        yield from ((k, main_text(b, None)) for k, b in waiting)

    rows: list[tuple] = []
    for (page_id, url), text in texts():
        rows.append((page_id, url, text, len(text)))
        if len(rows) == 1000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    page_id, url, text, size = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(page_id, pa.int64()), pa.array(url, pa.string()), pa.array(text, pa.string()), pa.array(size, pa.int64())],
        names=["page_id", "url", "text", "n_chars"],
    )


def extract(pages: DataFrame) -> DataFrame:
    """(``page_id``, ``url``, ``text``, ``n_chars``) for every page; a null page has an empty text.

    Pages with the same blocks of text aren't compared with each other, as they hold the same article. A
    large host spans many tasks; a page at the edge of one is compared with its other neighbour.
    """
    use_small_batches(pages.sparkSession)
    url = F.coalesce("url", F.lit(""))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), r"/$|\.html?$", "")
    place = F.concat(path, F.regexp_extract(rest, r"^[^?#]*(\?[^#]*)", 1))
    keyed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0)).alias("host"),
        # The driver holds a sample of these values, so a hash stands for what follows a long start.
        F.substring(place, 1, 200).alias("place"),
        F.xxhash64(place).alias("whole_place"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    order = ["host", "place", "whole_place", "page_id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(load_table(spark, folder, "pages"))
