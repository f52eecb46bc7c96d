"""Main text of web pages: markup says what is surely text or clutter, a suffix array per site finds the rest.

Text inside an article or main element is kept, and menus, footers, forms and the
like go.  Text that stands outside both is judged by repetition: what pages of a
site share word for word is its template.  To find it, every task concatenates
the words of its pages of a site and sorts their suffixes as far as ``RUN`` words.
The sorted runs of all tasks are merged by their words, and those on two pages or
more are removed wherever they cover such text.

Articles themselves take no part in this: sites republish texts, and a copied
article or a passage that articles share is still text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import read_documents, stored

RUN = 8                     # words that pages must share in a row
SLICES = 16                 # parts that the pages holding one run are dealt into
WORDS_AT_ONCE = 1_000_000   # words whose suffixes are sorted together
PAGES_AT_ONCE = 500
ARTICLE, OPEN, CLUTTER = "article", "open", "clutter"

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?][^>]*(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "xmp"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "option", "p", "pre",
    "section", "select", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
_SELF_ENDING = {"dd", "dt", "li", "option", "td", "th", "tr"}
_CLUTTER_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "object", "select", "svg", "template"} | _RAW
# Words in the class, id or role of an element that hold clutter.
_CLUTTER_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disclaimer", "disqus", "footer", "form", "login", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pager", "pagination", "popup", "promo", "promotion", "recommended",
    "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
_ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}


def _kind(tag: str, attributes: str, outside: str) -> str:
    """Whether an element holds the article, clutter, or text to be judged; ``outside`` is the kind of its parent."""
    if outside == CLUTTER or tag in _CLUTTER_TAGS or tag == "header" and outside == OPEN:
        return CLUTTER
    if tag in ("html", "body"):
        return outside
    names = {w.lower() for value in _NAMED.findall(attributes) for w in _WORD.findall(value)} if "=" in attributes else ()
    if names and (names & _CLUTTER_WORDS or outside == OPEN and "header" in names):
        return CLUTTER
    return ARTICLE if tag in ("article", "main") or names and names & _ARTICLE_WORDS else outside


def blocks_of(page: str) -> list[tuple[str, str]]:
    """(kind, text) of every block of a page in order, with character references decoded and white space made single."""
    blocks, parts, opened, at = [], [], [], 0
    kind = OPEN

    def flush() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((kind, text))
        parts.clear()

    def close(depth: int) -> None:
        nonlocal kind
        before = opened[depth - 1][1] if depth else OPEN
        if before != kind:
            flush()
        del opened[depth:]
        kind = before

    while match := _TAG.search(page, at):
        if match.start() > at:
            text = page[at:match.start()]
            parts.append(html.unescape(text) if "&" in text else text)
        at = match.end()
        ending, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag in _BLOCKS:
            flush()
        elif tag == "br":
            parts.append(" ")
        if ending:
            for depth in range(len(opened) - 1, -1, -1):
                if opened[depth][0] == tag:
                    close(depth)
                    break
            continue
        if tag in _RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag in _EMPTY:
            continue
        if tag in _BLOCKS:
            depth = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] in _BLOCKS), None)
            if depth is not None and (opened[depth][0] == "p" or opened[depth][0] == tag and tag in _SELF_ENDING):
                close(depth)
        inner = _kind(tag, attributes, kind)
        if inner != kind:
            flush()
        opened.append((tag, inner))
        kind = inner
    parts.append(html.unescape(page[at:]))
    flush()
    return blocks


def _site(url: str | None) -> str:
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


_PARSED = pa.schema([("site", pa.string()), ("text", pa.string()), ("open", pa.list_(pa.string())), ("clutter", pa.list_(pa.string()))])


def _parse(batches):
    """Split pages into the article's text, or the open text of pages that mark no article, and the clutter."""
    for batch in batches:
        for part in (batch.slice(i, PAGES_AT_ONCE) for i in range(0, batch.num_rows, PAGES_AT_ONCE)):
            rows = []
            for url, page in zip(part.column("url").to_pylist(), part.column("html").to_pylist()):
                blocks = blocks_of(page or "")
                text = [t for kind, t in blocks if kind == ARTICLE]
                rows.append((_site(url), " ".join(text) if text else None, [t for kind, t in blocks if kind == OPEN and not text],
                             [t for kind, t in blocks if kind == CLUTTER or kind == OPEN and text]))
            site, text, undecided, clutter = zip(*rows)
            columns = dict(zip(part.schema.names, part.columns)) | {"site": site, "text": text, "open": undecided, "clutter": clutter}
            schema = pa.schema([f for f in part.schema if f.name != "html"] + list(_PARSED))
            yield pa.record_batch([columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def _words(blocks: list[str]) -> list[str]:
    """The words of all blocks, with an empty one after each block, which no run reaches over."""
    return [w for block in blocks for w in [*block.split(" "), ""]]


def shared_runs(words: np.ndarray) -> np.ndarray:
    """For every position the rank of its suffix, as far as ``RUN`` words; equal runs have equal ranks.

    The suffixes are sorted by prefix doubling.  Runs that reach over a 0 have rank -1.
    """
    rank, whole, length = words.astype(np.int64), words > 0, 1
    while length < RUN:
        behind = np.zeros_like(rank)
        behind[:-length or None] = rank[length:]
        rank = np.unique(rank << 32 | behind, return_inverse=True)[1] + 1
        whole[:-length] &= whole[length:]
        whole[-length:] = False
        length *= 2
    return np.where(whole, rank, -1)


def _runs(every: bool):
    """(site, run, row, at): the runs of each page; with ``every``, all of its open text, else one per run and task."""
    schema = pa.schema([("site", pa.string()), ("run", pa.int64()), ("row", pa.int64()), ("last", pa.int64()), ("at", pa.int32())])

    def sort(site: str, pages: list[tuple[int, list[str]]]):
        numbers: dict[str, int] = {}
        codes = np.array([numbers.setdefault(w, len(numbers) + 1) if w else 0 for _, words in pages for w in words], np.int64)
        sizes = [len(words) for _, words in pages]
        rows = np.repeat(np.array([r for r, _ in pages], np.int64), sizes)
        places = np.concatenate([np.arange(n) for n in sizes])
        rank = shared_runs(codes)
        order = np.lexsort((rows, rank))
        order = order[rank[order] >= 0]
        if not len(order):
            return
        hashes = np.array([0, *(xxhash.xxh3_64_intdigest(w) for w in numbers)], np.uint64)[codes]
        run = np.zeros(len(codes), np.uint64)
        for i in range(RUN):
            run[:len(codes) - i] = run[:len(codes) - i] * np.uint64(0x100000001B3) + hashes[i:]
        last = order
        if not every:
            new = np.flatnonzero(np.diff(rank[order], prepend=-1))
            order, last = order[new], order[np.append(new[1:], len(order)) - 1]
        yield pa.record_batch([pa.array([site] * len(order), pa.string()), pa.array(run[order].view(np.int64)), pa.array(rows[order]),
                               pa.array(rows[last]), pa.array(places[order].astype(np.int32))], schema=schema)

    def work(batches):
        held, size = defaultdict(list), 0
        for batch in batches:
            for row, site, blocks in zip(*(c.to_pylist() for c in batch.columns)):
                words = _words(blocks)
                held[site].append((row, words))
                size += len(words)
                if size >= WORDS_AT_ONCE:
                    for name, pages in held.items():
                        yield from sort(name, pages)
                    held, size = defaultdict(list), 0
        for name, pages in held.items():
            yield from sort(name, pages)

    return work


def _without(batches):
    """Open text without the words that shared runs cover; a page that is nothing but a copy keeps its text."""
    for batch in batches:
        texts = []
        for blocks, runs in zip(batch.column("open").to_pylist(), batch.column("runs").to_pylist()):
            words = _words(blocks)
            covered = {at + i for at in runs or () for i in range(RUN)}
            texts.append(" ".join([w for i, w in enumerate(words) if w and i not in covered] or blocks))
        yield pa.record_batch([batch.column("_row"), pa.array(texts, pa.string())], names=["_row", "left"])


def extract_articles(pages: DataFrame, spark: SparkSession) -> DataFrame:
    """Every row of ``pages`` (page_id, url) with ``text``, the main text of its html.

    A null html or a page without text gives an empty text.  Rows that repeat an
    id, an address and a html count as one page of their site; a null address
    belongs to the site without a name.  Other columns of ``pages`` are ignored.
    """
    row = F.xxhash64("page_id", "url", "html")
    id_type = pages.schema["page_id"].dataType.simpleString()
    parsed = stored(pages.select("page_id", "url", row.alias("row"), "html").mapInArrow(
        _parse, f"page_id {id_type}, url string, row long, site string, text string, open array<string>, clutter array<string>"), spark, "page-blocks")
    runs = "site string, run long, row long, last long, at int"
    every = parsed.select("row", "site", F.concat("open", "clutter").alias("blocks")).where(F.size("blocks") > 0)
    shared = every.mapInArrow(_runs(False), runs).groupBy("site", "run").agg(F.min("row").alias("a"), F.max("last").alias("b")).where("a <> b")
    shared = shared.select("site", "run", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
    undecided = parsed.where(F.size("open") > 0)
    mine = undecided.select("row", "site", F.col("open").alias("blocks")).mapInArrow(_runs(True), runs)
    found = mine.withColumn("slice", F.pmod("row", F.lit(SLICES)).cast("int")).join(shared, ["site", "run", "slice"], "left_semi")
    covered = found.groupBy(F.col("row").alias("_row")).agg(F.collect_set("at").alias("runs"))
    judged = undecided.select("row", "open").dropDuplicates(["row"]).join(covered, F.col("row") == F.col("_row"), "left") \
        .select(F.col("row").alias("_row"), "open", "runs").mapInArrow(_without, "_row long, left string")
    marked = parsed.where(F.size("open") == 0).select("page_id", "url", F.coalesce("text", F.lit("")).alias("text"))
    rest = undecided.select("page_id", "url", "row").join(judged, F.col("row") == F.col("_row")).select("page_id", "url", F.col("left").alias("text"))
    return marked.unionByName(rest)


def article_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_articles(read_documents(spark, folder, "pages"), spark)
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
