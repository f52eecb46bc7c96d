"""From raw documents to packed training sequences.

Documents without a recognisable language go; lines that many documents share
stay in one of them; of each group of near duplicates one document stays;
documents that hold benchmark passages go; the rest is packed into sequences.

Every stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the other tables, and returns the documents
it keeps in the columns of ``docs``, whatever other columns these hold; the last
returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import decontaminate, language, lines, packing, simhash
from kestrel.llm.text import read_documents, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with text in a language; the tagger learns from the labelled ones among ``docs``."""
    return language.keep_identified(docs, language.train(docs))


def keep_first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that they share with at least two others."""
    return lines.keep_first_lines(docs, spark)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once if its row repeats."""
    found = simhash.near_duplicates(docs, spark)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage."""
    row = F.xxhash64("doc_id", "text")
    found = decontaminate.find_benchmark_text(docs.select(row.alias("doc_id"), "text"), read_documents(spark, folder, "benchmark"), spark)
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("hit")).distinct()
    return docs.join(hit, row == hit["hit"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packing.packed_documents(docs, spark)


STAGES = [
    ("language", keep_known_languages),
    ("lines", keep_first_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is a table that the next one reads."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), spark, f"corpus/{name.replace(' ', '-')}")
    return docs
