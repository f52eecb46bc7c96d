"""Word-log jobs: word counts, literal search and plain-text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import contains_literal, words
from kestrel.session import new_job_dir
from kestrel.sources.messages import distinct_records
from kestrel.sources.tables import read_table


def count_words(records: DataFrame) -> DataFrame:
    """Occurrences of each word over all ``value`` lines.

    Words are split on single spaces as in :func:`kestrel.functions.text.words`.
    Exploding then counting keeps partial aggregation, so frequent words are
    combined inside each task before the shuffle.
    """
    w = records.select(F.explode(words(F.col("value"))).alias("word"))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def count_words_per_interval(records: DataFrame, width: str = "2 seconds") -> DataFrame:
    """Word counts per epoch-aligned interval of arrival time; nothing carries over."""
    w = records.select(F.window("kafka_ts", width).start.alias("batch_start"),
                       F.explode(words(F.col("value"))).alias("word"))
    return w.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("occurrences"))


def search_lines(records: DataFrame, query: str = "hello") -> DataFrame:
    """Records whose value contains ``query`` as a literal, case-sensitive substring."""
    return records.where(contains_literal(F.col("value"), query)).select("kafka_partition", "kafka_offset", "value")


def export_text(records: DataFrame, path: str, files: int = 4) -> DataFrame:
    """Write non-null values as UTF-8 lines into at most ``files`` text files; return them read back.

    ``coalesce`` narrows the partitions without a shuffle when the input has
    more partitions than requested files.
    """
    lines = records.where(F.col("value").isNotNull()).select(F.col("value").alias("line"))
    lines.coalesce(files).write.mode("overwrite").option("lineSep", "\n").text(path)
    return records.sparkSession.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def load_word_records(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("value",)) -> DataFrame:
    """Distinct word-log records with their coordinates and ``columns``; only these are shuffled."""
    return distinct_records(read_table(spark, folder, "word_log"), list(columns))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over the distinct word-log records."""
    return count_words(load_word_records(spark, folder))


def stream_batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per two-second interval of arrival time, nothing carried over."""
    return count_words_per_interval(load_word_records(spark, folder, ("value", "kafka_ts")))


def line_search(spark: SparkSession, folder: str, query: str = "hello") -> DataFrame:
    """Word-log records whose value contains ``query`` literally."""
    return search_lines(load_word_records(spark, folder), query)


def word_text_export(spark: SparkSession, folder: str, files: int = 4) -> DataFrame:
    """Word-log values written as text files (at most ``files``) and read back as lines."""
    return export_text(load_word_records(spark, folder), f"{new_job_dir(spark, 'word_export')}/lines", files)
