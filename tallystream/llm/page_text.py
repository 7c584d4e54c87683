"""Main text of web pages, by their markup and by comparison with the page of the nearest URL.

Pages of a host are sorted by URL path, so that each one's neighbours are built from the same
template. Where the markup does not say what belongs to the article, the text lines of a page
are aligned with those of its nearest neighbour by longest common subsequence, and the lines
that both share are deleted.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallystream.llm.corpus import read_corpus

ARTICLE, FURNITURE, UNCLEAR = "article", "furniture", "unclear"
Line = tuple[str, str]  # text and which of these three it is

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|$)
      |<(?P<raw>script|style|noscript|template|svg|title|iframe|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)
      |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>
      |<[/!?a-z][^>]*(?:>|$)""",
    re.S | re.I | re.X,
)
_BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 head header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_BODIES = frozenset(["article", "main"])
_ASIDE = frozenset("aside button dialog footer form head nav select".split())
_NEVER_OPEN = frozenset("br hr img input link meta p li dt dd tr".split())
_ROLE = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*\b(?:ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|footer
    |header|menu|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe)\b""",
    re.I | re.X,
)


def page_lines(html: str) -> list[Line]:
    """The text blocks of a page in order, each on one line, with what the markup says of them."""
    lines: list[Line] = []
    words: list[str] = []
    opened: list[tuple[str, str]] = []  # elements that can hold blocks, and what they make of them

    def close_line() -> None:
        text = " ".join(unescape("".join(words)).split())
        if text:
            kinds = {kind for _, kind in opened}
            lines.append((text, FURNITURE if FURNITURE in kinds else ARTICLE if ARTICLE in kinds else UNCLEAR))
        words.clear()

    at = 0
    for m in _MARKUP.finditer(html):
        words.append(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag not in _BLOCKS and tag not in _ASIDE:
            if tag in ("br", "td", "th"):
                words.append(" ")
            continue
        close_line()
        if tag in _NEVER_OPEN:
            continue
        if m["end"]:
            last = next((i for i in reversed(range(len(opened))) if opened[i][0] == tag), None)
            if last is not None:
                del opened[last:]
        elif not m["rest"].endswith("/"):
            inside = any(kind == ARTICLE for _, kind in opened)
            if tag in _BODIES:
                kind = ARTICLE
            elif tag in _ASIDE or (tag == "header" and not inside) or (tag not in ("html", "body") and _ROLE.search(m["rest"])):
                kind = FURNITURE
            else:
                kind = UNCLEAR
            opened.append((tag, kind))
    words.append(html[at:])
    close_line()
    return lines


def shared_positions(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of both.

    Matching pairs are taken in the order of ``a`` and their longest rising run in ``b`` is
    kept, which is fast where few lines are equal.
    """
    where = defaultdict(list)
    for j, line in enumerate(b):
        where[line].append(j)
    tails: list[int] = []
    nodes: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(where.get(line, ())):
            k = bisect_left(tails, j)
            node = (i, nodes[k - 1] if k else None)
            tails[k : k + 1], nodes[k : k + 1] = [j], [node]
    found, node = set(), nodes[-1] if nodes else None
    while node:
        found.add(node[0])
        node = node[1]
    return found


def main_text(lines: list[Line], neighbour: list[Line] | None) -> str:
    """The article's lines, or on pages that declare none, those that the neighbour lacks."""
    article = [text for text, kind in lines if kind == ARTICLE]
    if article:
        return "\n".join(article)
    shared = shared_positions([t for t, _ in lines], [t for t, _ in neighbour]) if neighbour else set()
    rest = [(i, text) for i, (text, kind) in enumerate(lines) if kind == UNCLEAR]
    # A page that shares all its lines is a copy, which says nothing about the template.
    return "\n".join([t for i, t in rest if i not in shared] or [t for _, t in rest])


def _common(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", id: str = "page_id") -> DataFrame:
    """``id``, ``url`` and the main ``text`` of every page.

    Null and empty pages have the empty text. Pages without a URL share a host of their own.
    A page is compared with the neighbour, before or after it, whose path has the longest
    common beginning with its own, query string included. Versions of one address and pages with
    equal lines say nothing about the template and are not compared.
    Neighbours are sought within a task's range of sorted URLs, so a large host spreads over
    many tasks. Repeated rows give repeated results; other columns are not used.
    """
    address = F.coalesce(F.col(url), F.lit(""))
    rows = pages.select(
        F.col(id).alias("id"),
        F.col(url).alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("html"),
        F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"^(?:(?:[A-Za-z][\w+.-]*:)?//[^/?#]*)?([^#]*)", 1).alias("path"),
    )
    kinds = rows.schema["id"].dataType.simpleString(), rows.schema["url"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def page_rows() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500).to_pydict()
                    for key, link, page, host, path in zip(*(part[c] for c in ("id", "url", "html", "host", "path")), strict=True):
                        yield key, link, page_lines(page), host, path

        def texts() -> Iterator[tuple]:
            before = now = None  # ``before`` is the last page that can be compared
            for after in page_rows():
                if now:
                    yield *now[:2], _text(now, before, after)
                    if now[3] != after[3] or differ(now, after):
                        before = now
                now = after
            if now:
                yield *now[:2], _text(now, before, None)

        done: list[tuple] = []
        for row in texts():
            done.append(row)
            if len(done) == 1000:
                yield table(done)
                done = []
        if done:
            yield table(done)

    def differ(a: tuple, b: tuple) -> bool:
        return a[4] != b[4] and a[2] != b[2]

    def _text(page: tuple, *others: tuple | None) -> str:
        near = [o for o in others if o and o[3] == page[3] and differ(o, page)]
        best = max(near, key=lambda o: _common(o[4], page[4]), default=None)
        return main_text(page[2], best[2] if best else None)

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"id": a, "url": b, "text": c} for a, b, c in done], schema=arrow)

    arrow = to_arrow_schema(rows.select("id", "url", F.lit("").alias("text")).schema)
    ordered = rows.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id")
    found = ordered.mapInArrow(extract, f"id {kinds[0]}, url {kinds[1]}, text string")
    return found.select(F.col("id").alias(id), F.col("url").alias(url), "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    found = extract_text(read_corpus(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
