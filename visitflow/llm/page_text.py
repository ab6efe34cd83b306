"""Main text of web pages by templates deduced from pages of one host.

Tags that occur equally often on each of a host's pages share an occurrence
vector and form a class. A class whose tags occur once on most pages is part of
the host's template, and what its tags enclose are the template's slots. The
slot that holds the article is chosen for each host. Menus, adverts and the like
nested in it are left out, and so is text that the template itself repeats on
most pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.shingles import mix
from visitflow.llm.staging import staged
from visitflow.sources.tables import read_table

# Pages that must repeat a text before it counts as the template's own.
REPEATED = 3
# Elements that are never article text.
SKIPPED = {
    "head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select",
    "textarea", "iframe", "svg", "canvas", "object", "dialog", "menu",
}
# Words in a class or id that mark page furniture and reader comments.
FURNITURE = {
    "ad", "ads", "advert", "advertisement", "banner", "sponsor", "sponsored", "promo", "cookie", "cookies", "consent",
    "notice", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "comment", "comments",
    "disqus", "footer", "header", "masthead", "social", "share", "sharing", "related", "newsletter", "subscribe", "popup", "modal",
}
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that no class or id makes furniture.
CORE = {"html", "body", "main", "article"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3",
    "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Elements that can be a slot with the article, the likeliest kinds last.
SLOTS = ["body", "td", "div", "section", "main", "article"]

# Quotes hold a ">" only behind "=", and a tag without end takes in the rest of the page, as in browsers.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def parts(html: str) -> Iterator[tuple[str, str, str]]:
    """Text, opening and closing tags in page order, as (kind, element, names or text)."""
    at = 0
    while found := _MARKUP.search(html, at):
        if found.start() > at:
            yield "text", "", html[at : found.start()]
        at = found.end()
        if found[2]:
            name = found[2].lower()
            if found[1]:
                yield "close", name, ""
                continue
            names = " ".join("".join(n) for n in _NAMES.findall(found[3])) if found[3] else ""
            yield "open", name, names.lower()
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(html, at)
                at = end.start() if end else len(html)
    if at < len(html):
        yield "text", "", html[at:]


def is_furniture(name: str, names: str) -> bool:
    return name in SKIPPED or bool(names) and name not in CORE and not FURNITURE.isdisjoint(re.split(r"[^a-z]+", names))


def tag_of(name: str, names: str) -> str:
    """An element with its class and id, without numbers that differ from page to page."""
    return f"{name} {re.sub(r'[0-9]+', '', names)}".strip()


def outside_furniture(found: list[tuple[str, str, str]], wrappers: set[int]) -> Iterator[tuple[int, int]]:
    """Stretches of parts outside furniture; an element left open ends with the page."""
    inside, depth, start, core = "", 0, 0, 0
    for at, (kind, name, value) in enumerate(found):
        if depth:
            depth += (name == inside) * ((kind == "open") - (kind == "close"))
            if not depth:
                start = at + 1
            continue
        if name in ("main", "article"):
            core = max(0, core + (kind == "open") - (kind == "close"))
        # The header of an article has its title; any other is the site's.
        cut = is_furniture(name, value) or name == "header" and not core
        if kind == "open" and name not in VOID and at not in wrappers and cut:
            yield start, at
            inside, depth = name, 1
    if not depth:
        yield start, len(found)


def _weight(found: list[tuple[str, str, str]]) -> tuple[int, int, int]:
    """Number of main and of article elements, and length of text, outside elements that never hold an article."""
    mains, articles, length, inside, depth = 0, 0, 0, "", 0
    for kind, name, value in found:
        if depth:
            depth += (name == inside) * ((kind == "open") - (kind == "close"))
        elif kind == "text":
            length += len(value.strip())
        elif kind == "open" and name in SKIPPED:
            inside, depth = name, 1
        elif kind == "open":
            mains += name == "main"
            articles += name == "article"
    return mains, articles, length


def is_wrapper(names: str, inner: tuple[int, int, int], rest: tuple[int, int, int]) -> bool:
    """Whether an element holds the article although its class or id has a word of furniture.

    It does if it holds the main element, or all articles and most text. Without
    either, it must hold nearly all text and have the word in a compound only,
    as in has-sidebar, for comments can be far longer than the article.
    """
    if inner[0] or rest[0]:
        return inner[0] > 0
    if inner[1] or rest[1]:
        return not rest[1] and inner[2] > rest[2]
    return inner[2] > 10 * rest[2] and FURNITURE.isdisjoint(names.split())


def article_parts(html: str) -> Iterator[tuple[str, str, str]]:
    """The parts outside page furniture."""
    found = list(parts(html))
    wrappers: set[int] = set()
    while True:
        kept = list(outside_furniture(found, wrappers))
        rest = tuple(map(sum, zip((0, 0, 0), *(_weight(found[a:b]) for a, b in kept))))
        ends = [a for a, _ in kept[1:]] + [len(found)]
        cut = [(b, end) for (_, b), end in zip(kept, ends) if b < end and found[b][1] not in SKIPPED]
        opened = {b for b, end in cut if is_wrapper(found[b][2], _weight(found[b:end]), rest)}
        if not opened:
            break
        wrappers |= opened
    for a, b in kept:
        yield from found[a:b]


def placed_parts(html: str) -> Iterator[tuple[str, str, str, str]]:
    """The parts outside furniture, each with the tag of the innermost possible slot around it."""
    stack = [("body", "body")]
    for kind, name, value in article_parts(html):
        if name in SLOTS and name != "body":
            if kind == "open":
                stack.append((name, tag_of(name, value)))
            elif any(name == n for n, _ in stack):
                while stack.pop()[0] != name:
                    pass
        yield kind, name, value, stack[-1][1]


def tag_counts(html: str) -> dict[str, list[int]]:
    """For each tag outside furniture: how often it opens, and the length and checksum of text right inside."""
    found: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for kind, name, value, tag in placed_parts(html):
        if kind == "text":
            own = value.strip()
            found[tag][1] += len(own)
            found[tag][2] = crc32(own.encode(), found[tag][2])
        elif kind == "open" and name in SLOTS and name != "body":
            found[tag][0] += 1
    found["body"][0] = 1
    return found


def slot_text(html: str, slot: str, repeated: frozenset[str] = frozenset()) -> str:
    """The blocks of text inside a template slot, or of the whole body if the page lacks it.

    Text right inside the ``repeated`` tags is left out, unless it is the slot's own.
    """
    blocks: list[str] = []
    current: list[str] = []
    depth, seen = 0, slot == "body"
    element = slot.split(" ")[0]

    def close_block() -> None:
        if text := " ".join(unescape("".join(current)).split()):
            blocks.append(text)
        current.clear()

    for kind, name, value, tag in placed_parts(html):
        if slot != "body" and name == element:
            if kind == "open" and (depth or tag_of(name, value) == slot):
                depth, seen = depth + 1, True
            elif kind == "close" and depth:
                depth -= 1
                if not depth:
                    close_block()
        if depth or slot == "body":
            if kind == "text":
                if tag == slot or tag not in repeated:
                    current.append(value)
            elif name in BLOCKS:
                close_block()
            elif name == "br":
                current.append(" ")
    close_block()
    return "\n\n".join(blocks) if seen else slot_text(html, "body", repeated)


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, slot, repeated``: the template slot that holds a host's articles, and the tags whose text its pages repeat.

    ``pages`` has ``host``, ``page_id`` and ``html``. Occurrence vectors are
    compared by a combined hash, so counting needs one aggregation.
    """

    def run(batches):
        for batch in batches:
            hosts, tags, keys, counts, lengths, sums, pages = [], [], [], [], [], [], []
            for host, key, html in zip(*(c.to_pylist() for c in batch.columns)):
                found = tag_counts(html)
                page = sum(own for _, _, own in found.values())
                for tag, (count, length, own) in found.items():
                    hosts.append(host), tags.append(tag), keys.append(key), counts.append(count), lengths.append(length), sums.append(own), pages.append(page)
            vector = mix(np.array(keys, dtype=np.int64).view(np.uint64) + mix(np.array(counts, dtype=np.uint64))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(tags, pa.string()), *map(pa.array, (vector, np.array(counts, np.int64), np.array(lengths, np.int64), np.array(sums, np.int64), np.array(pages, np.int64)))], ["host", "tag", "vector", "n", "length", "own", "page"])

    counted = pages.select("host", F.xxhash64("page_id", "html"), "html").mapInArrow(run, "host string, tag string, vector long, n long, length long, own long, page long")
    # Copies of one page repeat its article too, so the rest of the pages must differ.
    repeated = (F.min("own") == F.max("own")) & (F.min("page") != F.max("page")) & (F.count(F.lit(1)) >= REPEATED) & (F.sum("length") > 0)
    tags = counted.groupBy("host", "tag").agg(F.bit_xor("vector").alias("vector"), F.count(F.lit(1)).alias("pages"), F.max("n").alias("most"), F.sum("length").alias("length"), repeated.alias("repeated"))
    classes = tags.groupBy("host", "vector").agg(F.max("pages").alias("pages"), F.max("most").alias("most"), F.collect_list(F.struct("tag", "length", "repeated")).alias("tags"))
    # A tag that occurs once on every page of its class is a slot of its own.
    whole = classes.groupBy("host").agg(F.max("pages").alias("all_pages"))
    usual = 2 * F.col("pages") > F.col("all_pages")
    slots = classes.join(whole, "host").select("host", usual.alias("usual"), ((F.col("most") == 1) & usual).alias("valid"), F.inline("tags"))
    slots = slots.withColumn("repeated", F.col("repeated") & F.col("usual"))
    kind = F.array_position(F.array(*map(F.lit, SLOTS)), F.split("tag", " ")[0])
    likely = F.struct("valid", F.when(kind > 4, kind).otherwise(0), ~F.col("repeated"), "length", "tag")
    return slots.where((F.col("length") > 0) | (kind > 4)).groupBy("host").agg(
        F.max_by("tag", likely).alias("slot"), F.collect_list(F.when(F.col("repeated"), F.col("tag"))).alias("repeated")
    )


def page_texts(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every page.

    White space inside a block becomes one space and blocks are joined by an
    empty line. A null or empty page has an empty text. Pages without a host in
    their address share one template. Repeated rows all come back; other
    columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"), host.alias("host"))
    # Written, so that its size is known and a small one need not move the pages.
    templates = staged(host_templates(rows), "page-templates")

    @F.arrow_udf("string")
    def text_of(html: pa.Array, slot: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = zip(html.to_pylist(), slot.to_pylist(), repeated.to_pylist())
        return pa.array([slot_text(h, s or "body", frozenset(r or ())) for h, s, r in rows], pa.string())

    joined = rows.join(templates, "host", "left").withColumn("text", text_of("html", "slot", "repeated"))
    return joined.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_texts(read_table(spark, data_dir, "pages"))
