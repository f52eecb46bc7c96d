"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint bit is set when more than half of a document's shingle hashes
have it.  Equal fingerprints are one node.  Fingerprints that differ in at most
``radius`` bits agree in at least two of ``radius + 2`` bit blocks, so each
pair of blocks gives a table of buckets, and any two linked fingerprints meet
in one of them.  Inside a bucket the fingerprints lie as 64 vertical bit planes:
one query is compared with the whole bucket at once, a carry-save counter adds
up the differing bits plane by plane, and the comparison ends as soon as every
member is beyond the radius.

A bucket returns a spanning forest of its links, not its pairs.  A large bucket
is cut into parts, and every two parts meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.text import read_documents, spaced_words_of, stored

BITS = 64
PART = 4096  # members of a bucket that one comparison holds


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = spaced_words_of(text)
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts.tolist(), ends[size - 1:].tolist(), strict=True)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        rows = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp) of every row; ``fp`` holds the 64 bits as a signed long."""
    def run(batches):
        for b in batches:
            found = np.array([fingerprint(t, shingle) for t in b["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, "doc_id string, fp long") \
        .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), "fp")


def _planes(values: list[int]) -> list[int]:
    """Plane k has bit i set when value i has bit k set."""
    bits = np.unpackbits(np.array(values, np.uint64).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return [int.from_bytes(row.tobytes(), "little") for row in np.packbits(bits.T, axis=1, bitorder="little")]


def within_radius(query: int, planes: list[int], everyone: int, radius: int) -> int:
    """A mask of the members that differ from ``query`` in at most ``radius`` bits."""
    levels = (radius + 1).bit_length()
    counter, beyond = [0] * levels, 0
    target = radius + 1
    for k, plane in enumerate(planes):
        carry = plane ^ everyone if query >> k & 1 else plane
        for j in range(levels):
            counter[j], carry = counter[j] ^ carry, counter[j] & carry
        # A member that reaches radius + 1 stays beyond, whatever its counter does later.
        reached = everyone
        for j in range(levels):
            reached &= counter[j] if target >> j & 1 else counter[j] ^ everyone
        beyond |= reached
        if beyond == everyone:
            return 0
    return everyone & ~beyond


def forest(left: list[int], right: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links between ``left`` and ``right`` that join all their linked members, without closing a ring."""
    values = left if left is right else left + right
    shift = len(values) - len(right)
    parent = list(range(len(values)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    planes, everyone = _planes(right), (1 << len(right)) - 1
    for i, query in enumerate(left):
        near = within_radius(query, planes, everyone, radius)
        if left is right:
            near &= -2 << i
        while near:
            low = near & -near
            near ^= low
            a, b = find(i), find(low.bit_length() - 1 + shift)
            if a != b:
                parent[max(a, b)] = min(a, b)
                yield query, right[low.bit_length() - 1]


def _bucket_keys(fp: Column, radius: int) -> Column:
    """One key per choice of two out of ``radius + 2`` bit blocks."""
    n = radius + 2
    cuts = [BITS * k // n for k in range(n + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    return F.explode(F.array(*[F.struct(F.lit(t).alias("table"), fp.bitwiseAND(F.lit(m).cast("bigint")).alias("bucket")) for t, m in enumerate(signed)]))


def near_links(nodes: DataFrame, spark: SparkSession, radius: int = 3) -> DataFrame:
    """(a, b): links between distinct fingerprints ``fp`` that join every two within ``radius`` bits."""
    keyed = nodes.select("fp", _bucket_keys(F.col("fp"), radius).alias("k")).select("fp", "k.*")
    sizes = keyed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    # Member of part p meets the members of parts 0..n-1; the smaller part's index comes first.
    members = keyed.join(sizes, ["table", "bucket"]).select("table", "bucket", "fp", own.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")) \
        .select("table", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "fp")
    group = ["table", "bucket", "low", "high"]
    dealt = members.repartition(*group).sortWithinPartitions(*group, "part", "fp")

    def links(batches):
        key, parts_of, found = None, {}, []

        def close():
            if key is None:
                return
            sides = list(parts_of.values())
            if key[2] == key[3]:
                found.extend(forest(sides[0], sides[0], radius))
            elif len(sides) == 2:
                found.extend(forest(sides[0], sides[1], radius))

        for b in batches:
            fps = b["fp"].to_numpy(np.int64).view(np.uint64).tolist()
            for k, part, fp in zip(zip(*(b[c].tolist() for c in group), strict=True), b["part"].tolist(), fps, strict=True):
                if k != key:
                    close()
                    key, parts_of = k, {}
                parts_of.setdefault(part, []).append(fp)
            yield _as_frame(found)
            found = []
        close()
        yield _as_frame(found)

    return dealt.mapInPandas(links, "a long, b long").distinct()


def _as_frame(found: list[tuple[int, int]]) -> pd.DataFrame:
    pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def near_duplicates(docs: DataFrame, spark: SparkSession, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) of every row: the smallest doc_id reachable over links of at most ``radius`` bits.

    Null and empty texts have fingerprint zero and are linked like any other;
    repeated rows share a component.  Rows without an id get the component of
    their fingerprint, which is null if no row of it has an id.
    """
    found = stored(fingerprints(docs, shingle), spark, "fingerprints")
    nodes = found.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    of = connected_components(near_links(nodes, spark, radius), spark)
    named = nodes.join(of.select(F.col("node").alias("fp"), "component"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    roots = named.join(smallest, "component").select("fp", "component_id")
    return found.join(roots, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint in hex and the smallest id of its group of near duplicates."""
    found = near_duplicates(read_documents(spark, folder), spark)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
