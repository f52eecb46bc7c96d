"""Document fingerprints by consistent weighted sampling, with DataFrame operations only.

A document is its set of terms (words between spaces and line breaks), each weighted by
its count.  Every one of ``SAMPLES`` samples draws, per term, two gamma
variables and a uniform one; they depend on the term only.  From them and the
weight follows a level and a value, and the term with the smallest value is the
sample.  Two documents agree in a sample with a probability equal to the
generalised Jaccard similarity of their weights.

The draws are computed from the 64-bit hash of the term, wherever it occurs.
Documents are laid out in slices of neighbouring ids, so that a document meets
the next one, and all counting happens, inside the slice.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.text import read_documents

SAMPLES = 64
SLICE_DOCS = 2000
MOST_SLICES = 20_000  # so the slices' first ids, one each, can be broadcast
PART = 16  # samples that one pass compares
STEPS = float(1 << 24)  # resolution of a value while it is compared
HALF = (1 << 32) - 1  # the low half of a 64-bit number


def sample(term: Column, log_weight: Column, nth: Column) -> Column:
    """A term's value in the ``nth`` sample, in the high half, and a number for the term at its level, in the low half.

    The least of a document's values tells which term and level won.  All draws
    come from the term's 64-bit hash, so different words draw independently.
    """
    bits = [F.xxhash64(term.bitwiseXOR(nth * 3 + kind)) for kind in range(3)]
    high = lambda x: (F.shiftrightunsigned(x, 32) + 0.5) / float(1 << 32)
    low = lambda x: (x.bitwiseAND(F.lit(HALF)) + 0.5) / float(1 << 32)
    r, c = (-F.log(high(x) * low(x)) for x in bits[:2])  # gamma variables of shape 2 and scale 1
    beta = high(bits[2])
    level = F.floor(log_weight / r + beta)
    value = F.log(c) + r * (beta - 1 - level)  # between -128 and 128
    return F.shiftleft((value * STEPS).cast("bigint"), 32).bitwiseOR(term.bitwiseXOR(level).bitwiseAND(F.lit(HALF)))


def signatures(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``signature``, an array of SAMPLES numbers, per group of ``keys``; ``texts`` holds them and ``text``.

    An empty text has the empty word as its only term.  If ``texts`` is
    partitioned by some of ``keys``, nothing is shuffled.
    """
    words = F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")
    terms = texts.select(*keys, F.explode(words).alias("word")).select(*keys, F.xxhash64("word").alias("term"))
    counts = terms.groupBy(*keys, "term").agg(F.log(F.count(F.lit(1))).alias("log_weight"))
    parts = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // PART - 1))).alias("part"))

    # More samples at once would make a method too long for the JVM to compile.
    least = parts.groupBy(*keys, "part").agg(*[F.min(sample(F.col("term"), F.col("log_weight"), F.col("part") * PART + i)).alias(f"s{i}") for i in range(PART)])
    numbers = F.array(*[F.col(f"s{i}").bitwiseAND(F.lit(HALF)) for i in range(PART)])
    joined = least.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("part", numbers.alias("numbers")))).alias("parts"))
    return joined.select(*keys, F.flatten("parts.numbers").alias("signature"))


def likeness(a: Column, b: Column) -> Column:
    """The share of samples in which two signatures agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / float(SAMPLES)


def as_text(signature: Column) -> Column:
    """Eight hex digits per sample."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def with_next(docs: DataFrame) -> DataFrame:
    """(slice, nth, copy, doc_id, text, next_text): documents by descending id, each with the next one's text.

    After the last comes the first.  Each slice ends with a copy of the document
    that follows it, marked by ``copy``.  Rows without an id come last.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), (-F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))).alias("place"))
    slices = min(MOST_SLICES, max(1, docs.count() // SLICE_DOCS))
    low = docs.agg(F.min("place")).first()[0]
    cuts = sorted({c for c in docs.approxQuantile("place", [k / slices for k in range(1, slices)], 0.2 / slices) if c > low}) if slices > 1 else []
    if cuts:
        sliced = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="place", outputCol="slice").transform(docs)
        sliced = sliced.withColumn("slice", F.col("slice").cast("int"))  # only whole numbers keep their partitioning through all steps
    else:
        sliced = docs.withColumn("slice", F.lit(0))
    first = sliced.groupBy(F.col("slice").alias("_slice")).agg(F.max("doc_id").alias("_first"))
    following = sliced.join(F.broadcast(first), (F.col("slice") == F.col("_slice")) & F.col("doc_id").eqNullSafe(F.col("_first"))).select(sliced.columns).withColumn("slice", F.pmod(F.col("slice") - 1, F.lit(len(cuts) + 1)))
    both = sliced.withColumn("copy", F.lit(False)).unionByName(following.withColumn("copy", F.lit(True)))
    order = Window.partitionBy("slice").orderBy("copy", F.desc_nulls_last("doc_id"), "text")
    return both.repartition("slice").select("slice", F.row_number().over(order).alias("nth"), "copy", "doc_id", "text", F.lead("text").over(order).alias("next_text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Per row: its fingerprint, that of its text with the last half replaced by the next document's beginning, and how alike they are."""
    rows = with_next(docs)
    edited = F.concat(F.expr("left(text, char_length(text) - char_length(text) div 2)"), F.expr("left(coalesce(next_text, ''), cast(char_length(text) div 2 as int))"))
    versions = rows.select("slice", "nth", "copy", F.posexplode(F.array("text", edited)).alias("version", "text")).where("not copy or version = 0")
    found = signatures(versions, ["slice", "nth", "version"])
    pairs = found.groupBy("slice", "nth").agg(F.max(F.when(F.col("version") == 0, F.col("signature"))).alias("own"),
                                              F.max(F.when(F.col("version") == 1, F.col("signature"))).alias("edited"))
    pairs = pairs.withColumn("next", F.lead("own").over(Window.partitionBy("slice").orderBy("nth")))
    about = rows.where("not copy").select("slice", "nth", "doc_id", F.char_length("text").cast("bigint").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"))
    return about.join(pairs, ["slice", "nth"]).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced texts."""
    return compare_with_edits(read_documents(spark, folder))
