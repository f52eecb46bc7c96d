"""Frequent phrases by dynamic itemset counting.

The corpus is dealt into a few shards, which are scanned in turn, round after
round.  Words are counted from the first scan on.  A longer phrase joins the
counting as soon as both of its parts, the one without its last word and the one
without its first, have been seen often enough, and leaves it after one full
round.  Short and long phrases are thus counted in the same scans, and each count
covers every shard exactly once.

What the scans must know about the phrases found so far is a table of fixed size:
a hash of the phrase leads to the scan in which it became frequent.  Phrases that
share a place can only start the counting of a longer phrase that proves rare;
they never change a count.
"""

from __future__ import annotations

import functools
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.text import LOWER, read_documents, stored
from kestrel.session import new_job_dir

SHARDS = 2
PLACES = 1 << 24        # entries of the table of frequent phrases
WORDS_AT_ONCE = 2_000_000  # words that a task counts before it hands on its counts
ROWS_AT_ONCE = 50_000
NEVER = 255
_STEP = np.uint64(0x100000001B3)  # between the words of a hashed phrase
_BREAK = b","           # ends a piece, so no word holds it
_PIECES = bytes(_BREAK[0] if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else LOWER[b] for b in range(256))
_COUNTS = "lang string, size int, phrase string, place long, start int, n long"
_COUNTS_ARROW = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("place", pa.int64()),
                           ("start", pa.int32()), ("n", pa.int64())])


def pieces_of(text: bytes) -> bytes:
    """Lower-cased words between blanks, with a break after every piece."""
    return text.translate(_PIECES).replace(_BREAK, b" , ") + b" , "


def number_words(texts: dict[str, list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words of each language's pieces, numbered from 1 on, the language of each, and the texts as numbers; 0 is a break."""
    words, spoken, codes = [b""], [np.zeros(1, np.int32)], []
    for i, pieces in enumerate(texts.values()):
        split = pc.ascii_split_whitespace(pa.array([b", " + b"".join(pieces).strip()], pa.large_binary()).cast(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        numbers = coded.indices.to_numpy().astype(np.int64)  # the break comes first
        codes.append(np.where(numbers > 0, numbers + len(words) - 1, 0))
        words += coded.dictionary.cast(pa.large_binary()).to_pylist()[1:]
        spoken.append(np.full(len(coded.dictionary) - 1, i, np.int32))
    return words, np.concatenate(spoken), np.concatenate(codes)


def _place(hashed: np.ndarray) -> np.ndarray:
    return ((hashed ^ (hashed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PLACES.bit_length() + 1)


def distinct(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of some columns of numbers from 0 on, and how often each occurs.

    Rows are packed into single numbers, which sort several times faster than
    positions do.  Where a row is too long for that, its head is numbered first.
    """
    bits = max(1, int(max(c.max() for c in columns)).bit_length())
    packed = columns[:63 // bits]
    key = functools.reduce(lambda k, column: k << bits | column, packed)

    def unpack(key):
        return [key >> bits * i & (1 << bits) - 1 for i in reversed(range(len(packed)))]

    if len(packed) == len(columns):
        key, counts = np.unique(key, return_counts=True)
        return unpack(key), counts
    heads, number = np.unique(key, return_inverse=True)
    (head, *rest), counts = distinct([number, *columns[len(packed):]])
    return [*unpack(heads[head]), *rest], counts


def _count(texts: dict[str, list[bytes]], found: np.ndarray, scan: int, shards: int, max_words: int):
    """Counts of the phrases that take part in this scan, exact within the given pieces of each language."""
    words, spoken, codes = number_words(texts)
    seeds = [xxhash.xxh32_intdigest(lang) for lang in texts]
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(word, seeds[i]) for word, i in zip(words, spoken.tolist())), np.uint64, len(words))
    words, langs = pa.array(words, pa.binary()).cast(pa.string()), pa.array(list(texts), pa.string())
    inside = codes > 0
    whole, hashed, places = inside, hashes[codes], None

    def place(columns):
        return _place(functools.reduce(lambda h, column: h * _STEP + hashes[column], columns[1:], hashes[columns[0]]))

    for size in range(1, max_words + 1):
        if size == 1:
            start = np.full(len(codes), -1, np.int16)
        else:
            whole = whole[:-1] & inside[size - 1:]
            hashed = hashed[:-1] * _STEP + hashes[codes[size - 1:]]
            since = found[places]
            start = np.maximum(since[:-1], since[1:]).astype(np.int16)
        places = _place(hashed)
        at = np.flatnonzero(whole & (start < scan) & (scan <= start + shards) & (start != NEVER))
        if not len(at):
            continue
        columns, counts = distinct([codes[at + i] for i in range(size)])
        for part in (slice(i, i + ROWS_AT_ONCE) for i in range(0, len(counts), ROWS_AT_ONCE)):
            here = [column[part] for column in columns]
            phrase = [words.take(pa.array(column)) for column in here]
            begun = np.full(len(here[0]), -1, np.int32) if size == 1 else np.maximum(found[place(here[:-1])], found[place(here[1:])])
            yield pa.record_batch([
                langs.take(pa.array(spoken[here[0]])), pa.array(np.full(len(here[0]), size, np.int32)),
                pc.binary_join_element_wise(*phrase, " ") if size > 1 else phrase[0],
                pa.array(place(here).astype(np.int64)), pa.array(begun.astype(np.int32)), pa.array(counts[part].astype(np.int64)),
            ], schema=_COUNTS_ARROW)
        if size == 1:  # all words of a language, as a phrase of no words
            n = np.bincount(spoken[codes[at]], minlength=len(langs))
            none = np.zeros(len(langs), np.int64)
            yield pa.record_batch([langs, pa.array(none.astype(np.int32)), pa.array([""] * len(langs)), pa.array(none),
                                   pa.array((none - 1).astype(np.int32)), pa.array(n.astype(np.int64))], schema=_COUNTS_ARROW)


def _scan(packed, scan: int, shards: int, max_words: int):
    def count(batches):
        found = np.frombuffer(zlib.decompress(packed.value), np.uint8)
        texts, held = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                pieces = pieces_of(text)
                texts[lang].append(pieces)
                held += pieces.count(b" ") - pieces.count(_BREAK)  # about its words and breaks
                if held >= WORDS_AT_ONCE:
                    yield from _count(texts, found, scan, shards, max_words)
                    texts, held = defaultdict(list), 0
        if texts:
            yield from _count(texts, found, scan, shards, max_words)
    return count


def count_phrases(docs: DataFrame, spark: SparkSession, min_count: int = 30, max_words: int = 4, shards: int = SHARDS) -> DataFrame:
    """(lang, size, phrase, n): every phrase of up to ``max_words`` words that occurs at least ``min_count`` times in its language.

    Phrases don't reach over punctuation or line ends; overlapping occurrences
    all count.  A row of size 0 holds the number of all words of the language.
    A null language is ``und``; a null text has no words.
    """
    folder = new_job_dir(spark, "phrase-shards")
    dealt = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
                        (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
    dealt.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    texts = spark.read.schema("lang string, text string, shard int").parquet(folder)
    found = np.full(PLACES, NEVER, np.uint8)
    totals, last = None, -1
    for scan in range(min(NEVER, max_words * shards)):
        packed = spark.sparkContext.broadcast(zlib.compress(found.tobytes(), 1))
        shard = texts.where(F.col("shard") == scan % shards).select("lang", "text")
        seen = shard.mapInArrow(_scan(packed, scan, shards, max_words), _COUNTS).withColumn("since", F.lit(None).cast("int"))
        both = seen if totals is None else seen.unionByName(totals)
        summed = both.groupBy("lang", "size", "phrase").agg(
            F.first("place").alias("place"), F.first("start").alias("start"), F.sum("n").alias("n"), F.min("since").alias("since"))
        frequent = F.col("n") >= min_count
        counting = F.lit(scan) < F.col("start") + shards
        totals = stored(summed.where(frequent | counting | (F.col("size") == 0)).withColumn(
            "since", F.coalesce("since", F.when(frequent & (F.col("size") > 0), F.lit(scan)))), spark, "phrase-counts")
        packed.unpersist()
        # At most one row of 4 KB per 32,768 places comes back.
        new = totals.where((F.col("since") == scan) & (F.col("size") < max_words))
        nth = F.col("place") + 1
        bits = new.groupBy(F.bitmap_bucket_number(nth).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(nth)).alias("bits"))
        for row in bits.collect():
            part = np.unpackbits(np.frombuffer(bytes(row["bits"]), np.uint8), bitorder="little")
            at = np.flatnonzero(part) + (row["bucket"] - 1) * len(part)
            found[at[found[at] == NEVER]] = scan
            last = scan
        if scan >= max(shards - 1, last + shards):
            break
    return totals.where((F.col("n") >= min_count) | (F.col("size") == 0)).select("lang", "size", "phrase", "n")


def score_phrases(counts: DataFrame, contained_percent: int = 80) -> DataFrame:
    """(lang, phrase, a, l, r, score): phrases of two words or more by how firmly their parts hold together.

    A phrase is cut in two where its parts occur most often without each other:
    ``l`` and ``r`` count the parts, and the score is 2,000,000 times ``a``, the
    count of the whole, over their sum.  A phrase that mostly occurs inside one
    longer phrase (``contained_percent`` of the time) is left out.
    """
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    parts = phrases.select("lang", "phrase", "a", F.explode(F.expr("""flatten(transform(sequence(1, size - 1), k -> array(
        struct(k, true AS head, array_join(slice(words, 1, k), ' ') AS part),
        struct(k, false AS head, array_join(slice(words, k + 1, size - k), ' ') AS part))))""")).alias("cut"))
    known = counts.where("size > 0").select(F.col("lang").alias("_lang"), F.col("phrase").alias("_phrase"), "n")
    cuts = parts.join(known, (F.col("lang") == F.col("_lang")) & (F.col("cut.part") == F.col("_phrase"))) \
        .groupBy("lang", "phrase", "a", F.col("cut.k").alias("k")) \
        .agg(F.max(F.when(F.col("cut.head"), F.col("n"))).alias("l"), F.max(F.when(~F.col("cut.head"), F.col("n"))).alias("r"))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    inner = phrases.where("size > 2").select("lang", "a", F.explode(F.expr("""flatten(transform(sequence(2, size - 1), k ->
        transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))""")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    inside = F.expr(f"CAST(longer AS DECIMAL(20, 0)) * 100 >= CAST(a AS DECIMAL(20, 0)) * {contained_percent}")
    return scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False))) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(docs: DataFrame, spark: SparkSession, min_count: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language, by score, then count, then byte order, with ``n``, the words of the language.

    Any other columns of ``docs`` are ignored; without rows there are no phrases.
    """
    counts = count_phrases(docs, spark, min_count)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(counts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in every language of the corpus."""
    return top_phrases(read_documents(spark, folder), spark)
