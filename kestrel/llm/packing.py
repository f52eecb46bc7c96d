"""Packing documents into training sequences as a cutting-stock problem.

A document's tokens are cut into full sequences and a remainder.  The
remainders' length histogram is all the planner sees: a linear program over
filling patterns, solved by column generation (a knapsack dynamic program
prices new patterns), says how often to use each pattern.  Patterns are rounded
down, and what stays is packed best-fit.

Lengths that cannot be combined without much padding, such as very many copies
of one document a little longer than half a sequence, are cut further, into
powers of two and a short rest, which always fit together.

Ranking the remainders by length turns the plan into an assignment: the k-th
document of a length takes the k-th place that the plan has for that length.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.pretokens import read_vocabulary, worker_encoder
from kestrel.llm.text import read_documents, stored
from kestrel.operators.ordering import number_rows

GRAIN = 8  # lengths are planned in steps of this many tokens
LEAST_CUT = 256  # remainders are cut into powers of two down to this one, and a rest
FULL = 0.98  # a pattern that fills less of a sequence has its documents cut further

Plan = list[tuple[tuple[tuple[int, int], ...], int]]  # ((class, how many), ...) and how many sequences


def price_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes 1..len(values) (a class is its own size) within ``capacity``."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        n = min(room, len(values))
        gain = values[:n] + best[room - 1::-1][:n]
        k = int(gain.argmax())
        best[room], choice[room] = (gain[k], k + 1) if gain[k] > best[room - 1] else (best[room - 1], 0)
    pattern, room = np.zeros(len(values)), capacity
    while room > 0:
        pattern[choice[room] - 1] += choice[room] > 0
        room -= max(1, choice[room])
    return float(best[capacity]), pattern


def solve_patterns(demand: np.ndarray, capacity: int, rounds: int = 3000) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, so that all of ``demand`` is met with the least sequences (fractional)."""
    classes = np.flatnonzero(demand)
    if not len(classes):
        return []
    need = demand[classes].astype(float)
    basis = np.diag(capacity // (classes + 1)).astype(float)  # at first, each sequence holds one class only
    inverse = np.diag(1 / np.diag(basis))
    amount = inverse @ need
    for turn in range(rounds):
        prices = inverse.sum(axis=0)
        values = np.zeros(len(demand))
        values[classes] = np.maximum(prices, 0)
        value, pattern = price_pattern(values, capacity)
        if value <= 1 + 1e-7:
            break
        entering = inverse @ pattern[classes]
        ratio = np.where(entering > 1e-9, amount / np.maximum(entering, 1e-9), np.inf)
        leaving = int(ratio.argmin())
        amount = np.maximum(amount - ratio[leaving] * entering, 0)
        amount[leaving] = ratio[leaving]
        basis[:, leaving] = pattern[classes]
        pivot = inverse[leaving] / entering[leaving]
        inverse -= np.outer(entering, pivot)
        inverse[leaving] = pivot
        if turn % 200 == 199:  # rounding errors add up in the updated inverse
            inverse = np.linalg.inv(basis)
            amount = np.maximum(inverse @ need, 0)
    return [(np.bincount(classes, basis[:, k], len(demand)), float(amount[k])) for k in range(len(classes))]


def plan_sequences(demand: np.ndarray, capacity: int) -> Plan:
    """Whole uses of patterns that together hold exactly ``demand`` (how many of class 1, 2, ...)."""
    plan: Counter[tuple[tuple[int, int], ...]] = Counter()
    left = demand.astype(np.int64).copy()
    for pattern, amount in solve_patterns(demand, capacity):
        counts = pattern.round().astype(np.int64)
        used = np.flatnonzero(counts)
        times = int(min(np.floor(amount + 1e-6), (left[used] // counts[used]).min())) if len(used) else 0
        if times > 0:
            left -= times * counts
            plan[tuple((int(k) + 1, int(counts[k])) for k in used)] += times
    while left.any():
        # Largest first, each time as often as the rest allows.
        room, counts = capacity, np.zeros_like(left)
        for k in np.flatnonzero(left)[::-1]:
            counts[k] = min(left[k], room // (k + 1))
            room -= counts[k] * (k + 1)
        used = np.flatnonzero(counts)
        times = int((left[used] // counts[used]).min())
        left -= times * counts
        plan[tuple((int(k) + 1, int(counts[k])) for k in used)] += times
    return sorted(plan.items())


def _cuts(rest: int, size: int) -> list[int]:
    """The powers of two in ``rest`` from LEAST_CUT on, and what remains."""
    cuts, power = [], size // 2
    while power >= LEAST_CUT:
        if rest & power:
            cuts.append(power)
        power //= 2
    return cuts + [rest % LEAST_CUT] * (rest % LEAST_CUT > 0)


def token_pieces(docs: DataFrame, vocabulary: bytes, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Per row: token count, remainder length, and checksums of its full sequences, its remainder and the remainder's cuts."""
    end = end_id.to_bytes(4, "little")

    def run(batches):
        encoder = worker_encoder(vocabulary)
        for b in batches:
            rows, texts = [], list(b["text"])
            for at in range(0, len(texts), 500):
                for doc_id, ids in zip(b["doc_id"][at:at + 500], encoder.ids(texts[at:at + 500]), strict=True):
                    ids += end
                    n = len(ids) // 4
                    rest = ids[n // size * size * 4:]
                    cuts, start = [], 0
                    for length in _cuts(n % size, size):
                        cuts.append(zlib.crc32(rest[start:start + 4 * length]))
                        start += 4 * length
                    full = [zlib.crc32(ids[k:k + 4 * size]) for k in range(0, n // size * size * 4, 4 * size)]
                    rows.append((doc_id, n, n % size, full, zlib.crc32(rest), cuts))
            yield pd.DataFrame(rows, columns=["doc_id", "doc_tokens", "rest", "full_crc", "rest_crc", "cut_crc"])

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        run, "doc_id string, doc_tokens long, rest int, full_crc array<long>, rest_crc long, cut_crc array<long>")


_PLACES = T.StructType([T.StructField(n, T.LongType()) for n in ("kind", "first", "upto", "per_sequence", "sequence", "slot")])


def _places(kind: int, plan: Plan, sequence: int) -> tuple[list[tuple], int]:
    """Ranges of ranks per class, with the sequence and slot where each range begins."""
    rows, taken = [], Counter()
    for pattern, times in plan:
        slot = 0
        for size, count in pattern:
            rows.append((kind + size, taken[size], taken[size] + count * times, count, sequence, slot))
            taken[size] += count * times
            slot += count
        sequence += times
    return rows, sequence


def pack(pieces: DataFrame, spark: SparkSession, size: int = 2048) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset): every token in exactly one piece.

    ``pieces`` comes from ``token_pieces``.  Only the length histogram (at most
    ``size`` counts) reaches the driver, and the plan made of it is broadcast.
    """
    ranked = number_rows(stored(pieces, spark, "token-pieces"), "rest", "doc_id", "rest_crc")
    histogram = {r["rest"]: r["count"] for r in ranked.groupBy("rest").count().collect()}
    capacity, step = size // GRAIN, lambda n: -(-n // GRAIN)
    whole = np.zeros(capacity, np.int64)
    for rest, n in histogram.items():
        if rest:
            whole[step(rest) - 1] += n
    planned = plan_sequences(whole, capacity)
    full = [(p, n) for p, n in planned if sum(k * c for k, c in p) >= FULL * capacity]
    stays = Counter()
    for pattern, n in full:
        for k, c in pattern:
            stays[k] += c * n

    # In rank order, the first documents of each class stay whole; the others are cut.
    lengths, cut_demand, seen = [], np.zeros(size, np.int64), Counter()
    rank = 0
    for rest, n in sorted(histogram.items()):
        k = step(rest)
        if rest:
            keep = max(0, min(n, stays[k] - seen[k]))
            cuts = _cuts(rest, size)
            bases = []
            for c in cuts:
                bases.append(int(cut_demand[c - 1]))
                cut_demand[c - 1] += n - keep
            # A length below LEAST_CUT, or a power of two, has itself as its only cut.
            lengths.append((rest, rank, k, seen[k], keep, cuts, bases))
            seen[k] += n
        rank += n
    # Cuts of one length share a counter, also where they come from the same document.
    cut_classes = np.zeros(capacity, np.int64)
    first_of = {}
    for c in np.flatnonzero(cut_demand) + 1:
        first_of[int(c)] = int(cut_classes[step(int(c)) - 1])
        cut_classes[step(int(c)) - 1] += cut_demand[c - 1]
    places, upto = _places(0, full, 0)
    more, upto = _places(size, plan_sequences(cut_classes, capacity), upto)

    known = spark.createDataFrame(
        [(rest, first, k, before, keep, cuts, [b + first_of.get(c, 0) for b, c in zip(bases, cuts, strict=True)])
         for rest, first, k, before, keep, cuts, bases in lengths],
        "rest int, first long, class long, before long, keep long, cuts array<long>, bases array<long>")
    rests = ranked.join(F.broadcast(known), "rest").withColumn("nth", F.col("pos") - 1 - F.col("first"))
    begin = F.col("doc_tokens") - F.col("rest")
    as_whole = F.array(F.struct(begin.alias("start"), F.col("rest").cast("long").alias("length"), F.col("rest_crc").alias("crc"),
                                F.col("class").alias("kind"), (F.col("before") + F.col("nth")).alias("rank")))
    as_cuts = F.transform("cuts", lambda c, i: F.struct(
        (begin + F.aggregate(F.slice("cuts", 1, i), F.lit(0).cast("long"), lambda a, x: a + x)).alias("start"), c.alias("length"), F.get("cut_crc", i).alias("crc"),
        (F.lit(size) + F.ceil(c / GRAIN)).alias("kind"), (F.get("bases", i) + F.col("nth") - F.col("keep")).alias("rank")))
    short = rests.select("doc_id", "doc_tokens", F.inline(F.when(F.col("nth") < F.col("keep"), as_whole).otherwise(as_cuts)))
    table = F.broadcast(spark.createDataFrame(places + more, _PLACES))
    inside = F.col("rank") - F.col("first")
    placed = short.join(table, "kind").where((inside >= 0) & (F.col("rank") < F.col("upto"))).select(
        "doc_id", "start", "length", F.col("crc").alias("ids_crc32"), "doc_tokens",
        (F.col("sequence") + F.floor(inside / F.col("per_sequence"))).alias("sequence_id"), (F.col("slot") + inside % F.col("per_sequence")).alias("slot"))
    before = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.withColumn("offset", F.coalesce(before, F.lit(0))).drop("slot")

    longest = ranked.agg(F.max(F.size("full_crc"))).first()[0] or 0
    complete = ranked.select("doc_id", "doc_tokens", "pos", F.posexplode("full_crc").alias("k", "ids_crc32")).select(
        "doc_id", (F.col("k") * F.lit(size).cast("long")).alias("start"), F.lit(size).cast("long").alias("length"), "ids_crc32", "doc_tokens",
        (F.lit(upto) + (F.col("pos") - 1) * longest + F.col("k")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(complete)


def packed_documents(docs: DataFrame, spark: SparkSession, vocabulary: bytes | None = None, size: int = 2048) -> DataFrame:
    """Pack every row of ``docs``; null and empty texts are their end token alone, and repeated rows are packed each."""
    pieces = token_pieces(docs, vocabulary or read_vocabulary(), size)
    return pack(pieces, spark, size).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(read_documents(spark, folder), spark)
