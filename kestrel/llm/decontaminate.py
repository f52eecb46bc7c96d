"""Benchmark passages inside training documents, found through a positional inverted index.

``build_index`` stores the corpus as segments, one row per block of documents:
the block's vocabulary and, per term, the sorted positions where it stands.
``search`` looks up every window of ``window`` consecutive benchmark words in
every segment.  The lists of a window's terms are shifted by the term's offset
and intersected, starting with the term that is rarest in the segment, so
common words are only looked up for the few places still open.  Windows whose
rarest terms merely stand close together are proximity matches.

Segments never meet each other, so nothing but results is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import read_documents, stored, words_of

SEGMENT_WORDS = 1_000_000  # words per segment; a longer document is a segment of its own
ITEMS_PER_BLOCK = 5_000  # benchmark items that meet a segment at once
SLOP = 20  # a proximity match has its rarest terms at most this many words apart
GAP = SLOP + 1  # empty positions between documents, so that no match spans two
NEAR_TERMS = 3

_SEGMENT = "segment string, ids array<string>, starts binary, lengths binary, vocabulary binary, term_starts binary, steps binary"
_MATCH = "segment string, number int, doc_id string, n_words long, from_word array<long>, to_word array<long>, items array<string>, near_items array<string>"


def _segment(name: str, ids: list, split: list[list[bytes]]) -> pd.DataFrame:
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    starts = np.concatenate([[0], np.cumsum(lengths + GAP)[:-1]])
    number: dict[bytes, int] = {}
    terms = np.fromiter((number.setdefault(w, len(number)) for ws in split for w in ws), np.int32, int(lengths.sum()))
    positions = np.arange(len(terms)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    postings = positions[np.argsort(terms, kind="stable")]
    term_starts = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(number)))])
    # Steps between neighbouring positions compress far better than the positions.
    return pd.DataFrame({"segment": [name], "ids": [ids], "starts": [starts.tobytes()], "lengths": [lengths.tobytes()],
                         "vocabulary": [b" ".join(number)], "term_starts": [term_starts.tobytes()],
                         "steps": [np.diff(postings, prepend=0).astype(np.int32).tobytes()]})


def build_index(docs: DataFrame) -> DataFrame:
    """Index segments of ``docs`` (doc_id, text); null texts have no words but keep their row."""
    def run(batches):
        ids, split, words, made = [], [], 0, 0
        for b in batches:
            for doc_id, text in zip(b["doc_id"], b["text"], strict=True):
                ws = words_of(text)
                if ids and words + len(ws) > SEGMENT_WORDS:
                    yield _segment(f"{TaskContext.get().partitionId()}-{made}", ids, split)
                    ids, split, words, made = [], [], 0, made + 1
                ids.append(doc_id)
                split.append(ws)
                words += len(ws)
        if ids:
            yield _segment(f"{TaskContext.get().partitionId()}-{made}", ids, split)

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, _SEGMENT)


class _Postings:
    """One segment's lists, as one sorted array of term * span + position."""

    def __init__(self, row) -> None:
        self.starts, self.lengths = np.frombuffer(row.starts, np.int64), np.frombuffer(row.lengths, np.int64)
        self.term_starts = np.frombuffer(row.term_starts, np.int64)
        self.positions = np.cumsum(np.frombuffer(row.steps, np.int32), dtype=np.int64)
        self.sizes = np.diff(self.term_starts)
        self.span = int(self.starts[-1] + self.lengths[-1]) + 2 * GAP
        self.keys = np.repeat(np.arange(len(self.sizes)), self.sizes) * self.span + self.positions
        self.number = {w: k for k, w in enumerate(row.vocabulary.split())}

    def expand(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of each of ``terms``, with the index of the term they belong to."""
        sizes = self.sizes[terms]
        owner = np.repeat(np.arange(len(terms)), sizes)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.term_starts[terms][owner]
        return owner, self.positions[at]

    def next_after(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """The first position of each term at or after ``positions``, or a far one."""
        wanted = terms * self.span + np.maximum(positions, 0)
        at = np.searchsorted(self.keys, wanted)
        found = self.keys[np.minimum(at, len(self.keys) - 1)]
        return np.where((at < len(self.keys)) & (found < (terms + 1) * self.span), found - terms * self.span, 2 * self.span)

    def phrases(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, start) of every exact occurrence."""
        order = np.argsort(self.sizes[windows], axis=1, kind="stable")
        rows = np.arange(len(windows))
        owner, position = self.expand(windows[rows, order[:, 0]])
        start = position - order[owner, 0]
        for k in range(1, windows.shape[1]):
            offset = order[owner, k]
            stays = (start >= 0) & (self.next_after(windows[owner, offset], start + offset) == start + offset)
            owner, start = owner[stays], start[stays]
        return owner[start >= 0], start[start >= 0]

    def close_terms(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, position) where the window's rarest terms stand within SLOP words of the rarest."""
        order = np.argsort(self.sizes[windows], axis=1, kind="stable")
        owner, position = self.expand(windows[np.arange(len(windows)), order[:, 0]])
        for k in range(1, min(NEAR_TERMS, windows.shape[1])):
            near = self.next_after(windows[owner, order[owner, k]], position - SLOP) <= position + SLOP
            owner, position = owner[near], position[near]
        return owner, position


@lru_cache(maxsize=2)
def _windows(items: tuple[tuple[str, str], ...], window: int) -> tuple[list[bytes], dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The items' distinct words, and by window length the windows (as word numbers) with their items."""
    number: dict[bytes, int] = {}
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for k, (_, text) in enumerate(items):
        ids = np.array([number.setdefault(w, len(number)) for w in words_of(text)], np.int64)
        if len(ids):
            size = min(window, len(ids))
            by_length.setdefault(size, []).append((np.lib.stride_tricks.sliding_window_view(ids, size), k))
    return list(number), {n: (np.concatenate([w for w, _ in found]), np.repeat([k for _, k in found], [len(w) for w, _ in found]))
                          for n, found in by_length.items()}


def _find(row, items: tuple[tuple[str, str], ...], window: int) -> Iterator[tuple]:
    """One match row per document of the segment."""
    index, (words, by_length) = _Postings(row), _windows(items, window)
    here = np.array([index.number.get(w, -1) for w in words] or [-1], np.int64)
    covered = np.zeros(index.span + 1, np.int32)
    hits: set[tuple[int, int]] = set()
    near: set[tuple[int, int]] = set()
    document = lambda position: np.searchsorted(index.starts, position, side="right") - 1
    for size, (windows, owner) in by_length.items():
        local = here[windows]
        known = (local >= 0).all(axis=1)
        if not known.any():
            continue
        local, of = local[known], owner[known]
        match, start = index.phrases(local)
        np.add.at(covered, start, 1)
        np.add.at(covered, start + size, -1)
        hits.update(zip(document(start).tolist(), of[match].tolist(), strict=True))
        match, position = index.close_terms(local)
        near.update(zip(document(position).tolist(), of[match].tolist(), strict=True))
    inside = np.concatenate([[0], np.cumsum(covered) > 0, [0]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(inside))
    spans: dict[int, list[tuple[int, int]]] = {}
    for d, a, b in zip(document(edges[::2]).tolist(), edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        spans.setdefault(d, []).append((a - int(index.starts[d]), b - int(index.starts[d])))
    found: dict[int, tuple[list, list]] = {}
    for pairs, side in ((hits, 0), (near - hits, 1)):
        for d, k in pairs:
            found.setdefault(d, ([], []))[side].append(items[k][0])
    for d, doc_id in enumerate(row.ids):
        exact, close = found.get(d, ([], []))
        yield (row.segment, d, doc_id, int(index.lengths[d]), [a for a, _ in spans.get(d, [])], [b for _, b in spans.get(d, [])], exact, close)


def search(index: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per indexed document: its id, words, hit words, and items found exactly or nearby.

    ``benchmark`` has (item_id, text).  An item shorter than ``window`` words is
    one window; items without words match nothing.  Passages of items without an
    id count as hits, but no list names them.  The items meet the segments in blocks, which the planner broadcasts only when they are small.
    Repeated items count once.
    """
    items = benchmark.select(F.struct(F.col("item_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text")).alias("item"))
    items = items.distinct()
    n_blocks = -(-items.count() // ITEMS_PER_BLOCK)
    if n_blocks:
        block = F.pmod(F.xxhash64("item"), F.lit(n_blocks))
        blocks = items.groupBy(block.alias("block")).agg(F.sort_array(F.collect_list("item")).alias("block_items")).select("block_items")
    else:  # the documents still need their rows
        blocks = index.sparkSession.createDataFrame([([],)], "block_items array<struct<id: string, text: string>>")
    pairs = index.crossJoin(blocks)

    def run(batches):
        for b in batches:
            for row in b.itertuples():
                rows = _find(row, tuple((x["id"], x["text"]) for x in row.block_items), window)
                yield pd.DataFrame(list(rows), columns=[c.split()[0] for c in _MATCH.split(", ")])

    found = pairs.mapInPandas(run, _MATCH).groupBy("segment", "number").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list(F.arrays_zip("from_word", "to_word")))).alias("spans"),
        F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_list("items"))))).alias("items"),
        F.array_distinct(F.array_compact(F.flatten(F.collect_list("near_items")))).alias("near_items"))
    # Spans found for different blocks of items may overlap: count each word once.
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto"))
    n_hit = F.aggregate("spans", start, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["to_word"] - F.greatest(acc["upto"], s["from_word"]))).alias("n"),
        F.greatest(acc["upto"], s["to_word"]).alias("upto")), lambda acc: acc["n"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans", "items", F.array_except("near_items", "items").alias("near_items"))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, spark: SparkSession, window: int = 10) -> DataFrame:
    """``search`` over a freshly stored index of ``docs``; ``doc_id`` keeps its type.  Repeated rows give repeated results."""
    index = stored(build_index(docs), spark, "positional-index")
    return search(index, benchmark, window).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words stand in benchmark passages, and whose."""
    found = find_benchmark_text(read_documents(spark, folder), read_documents(spark, folder, "benchmark"), spark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("bigint").alias("n_near_items"))
