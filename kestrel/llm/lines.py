"""Removal of lines that many documents share, with DataFrame operations only.

A line's key is the line without white space at its ends and with A-Z in lower
case.  A key of at least ``min_chars`` characters found in at least
``min_docs`` documents stays only in the document with the largest id.

The hashed keys are range-partitioned and sorted by document and position, so
each document's first occurrence of a key streams past first and is marked.  A
key that very many documents hold is dealt into slices by document; the marked
rows alone then tell how many documents hold it and which one keeps it, and the
answer goes back to every slice.  The decisions come back as a sparse bitmap per
document, which says which lines go, instead of as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.text import read_documents, stored

SLICES = 64  # parts that the documents holding one key are dealt into
_SPACE = "\t\n\x0b\f\r "
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _row_hash() -> Column:
    # Rows that repeat an id with another text have lines of their own.
    return F.xxhash64("doc_id", "text").alias("row_hash")


def line_occurrences(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """(key, slice, doc_id, row_hash, pos, first): the long enough lines, in key, document and position order.

    ``first`` marks the first row of each document with an id and key.
    """
    lines = docs.select("doc_id", _row_hash(), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    key = F.translate(F.btrim("line", F.lit(_SPACE)), _UPPER, _UPPER.lower())
    keyed = lines.select("doc_id", "row_hash", "pos", key.alias("text")).where(F.char_length("text") >= min_chars)
    hashed = keyed.select(F.unhex(F.md5("text")).alias("key"), F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice"),
                          "doc_id", "row_hash", "pos")
    ordered = hashed.repartitionByRange("key", "slice").sortWithinPartitions("key", "slice", F.desc("doc_id"), "pos")
    before = F.lag("doc_id").over(Window.partitionBy("key", "slice").orderBy(F.desc("doc_id"), "pos"))
    return ordered.withColumn("first", F.col("doc_id").isNotNull() & ~before.eqNullSafe(F.col("doc_id")))


def drop_bitmaps(occurrences: DataFrame, min_docs: int = 3) -> DataFrame:
    """(doc_id, row_hash, dropped): per document that loses lines, a map from pos div 64 to a word of 64 drop bits."""
    shared = occurrences.groupBy("key").agg(F.count_if("first").alias("docs"), F.max("doc_id").alias("keeper"), F.collect_set("slice").alias("slices")) \
        .where(F.col("docs") >= min_docs).select("key", "keeper", F.explode("slices").alias("slice"))
    gone = occurrences.join(shared, ["key", "slice"]).where(F.coalesce(F.col("doc_id") != F.col("keeper"), F.lit(True)))
    words = gone.groupBy("doc_id", "row_hash", F.expr("pos div 64").alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
    return words.groupBy("doc_id", "row_hash").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def _without_shared_lines(docs: DataFrame, spark: SparkSession, min_chars: int, min_docs: int) -> DataFrame:
    """(row, kept, n_lines, n_dropped), where ``row`` holds all columns of ``docs``, whatever their names."""
    occurrences = stored(line_occurrences(docs.select("doc_id", "text"), min_chars), spark, "line-occurrences")
    bitmaps = drop_bitmaps(occurrences, min_docs)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), _row_hash().alias("hash"))
    joined = rows.join(bitmaps, (F.col("hash") == F.col("row_hash")) & F.col("id").eqNullSafe(F.col("doc_id")), "left")
    dropped, text = F.col("dropped"), F.col("row.text")

    def stays(_line: Column, pos: Column) -> Column:
        bits = F.coalesce(F.try_element_at(dropped, F.floor(pos / 64)), F.lit(0).cast("bigint"))
        return F.getbit(bits, pos % 64) == 0

    kept = F.when(dropped.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.filter(_lines(text), stays), "\n"))
    n_dropped = F.aggregate(F.map_values(dropped), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    return joined.select("row", kept.alias("kept"), F.size(_lines(text)).cast("bigint").alias("n_lines"),
                         F.coalesce(n_dropped, F.lit(0)).cast("bigint").alias("n_dropped"))


def drop_shared_lines(docs: DataFrame, spark: SparkSession, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Every row of ``docs`` with ``kept`` (its text without the dropped lines), ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line, which is too short to drop; ``kept``
    is then empty.  Documents without an id count as none towards ``min_docs``
    and lose every shared line.  Repeated rows count as one document and get the
    same result each.  Texts are split whole, however long.  Columns of ``docs``
    that have one of the three names are replaced.
    """
    found = _without_shared_lines(docs, spark, min_chars, min_docs)
    added = ["kept", "n_lines", "n_dropped"]
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)


def keep_first_lines(docs: DataFrame, spark: SparkSession, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with the same columns, whose ``text`` has lost the lines that ``drop_shared_lines`` drops, and ``n_chars``, if there, its new length."""
    found = _without_shared_lines(docs, spark, min_chars, min_docs)
    changed = {"text": F.col("kept"), "n_chars": F.char_length("kept")}
    return found.select(*[changed.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped and a digest of the text that stays."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return drop_shared_lines(docs, spark).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
