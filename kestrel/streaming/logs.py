"""Landing the message logs and counting words over the word log as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.plans.logs import resume_points
from kestrel.plans.words import count_words
from kestrel.session import new_job_dir
from kestrel.sources.messages import union_logs
from kestrel.sources.tables import MESSAGE_LOGS, MESSAGE_SCHEMA, read_stream, read_table
from kestrel.streaming.common import keep_totals
from kestrel.streaming.ledger import BatchLedger
from kestrel.streaming.offsets import committed_offsets, publish_unread
from kestrel.streaming.runner import drain

WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("occurrences", T.LongType())])


def raw_log_landing(spark: SparkSession, folder: str, work: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Land all four message logs into one raw table partitioned by topic, each record once.

    Each batch is committed atomically with the ranges of its offsets, which tell
    replayed copies from new records, so restarts neither lose nor repeat any.
    """
    work = work or new_job_dir(spark, "raw_landing")
    ledger = BatchLedger(spark, f"{work}/tables", f"{work}/checkpoint")
    stream = union_logs([read_stream(spark, folder, n, files_per_batch) for n in MESSAGE_LOGS])

    drain(stream, f"{work}/checkpoint",
          lambda b, i: publish_unread(ledger, b, i, lambda rows: ledger.stage("raw", rows, i, ["topic"])))
    return ledger.read("raw", MESSAGE_SCHEMA).select(*MESSAGE_SCHEMA.fieldNames())


def stream_word_count(spark: SparkSession, folder: str, work: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Cumulative word counts over the word-log stream; every batch commits the full table, and the newest one is returned."""
    work = work or new_job_dir(spark, "stream_word_count")
    ledger = BatchLedger(spark, f"{work}/tables", f"{work}/checkpoint")
    keep_totals(read_stream(spark, folder, "word_log", files_per_batch), ledger, f"{work}/checkpoint", count_words, WORDS_SCHEMA)
    return ledger.latest("totals", WORDS_SCHEMA)


def exactly_once_word_counts(spark: SparkSession, folder: str, app_id: str = "word-totals",
                             group_id: str = "wc-group", work: str | None = None,
                             files_per_batch: int | None = None,
                             fail_batch: int | None = None, checkpoint: str | None = None) -> DataFrame:
    """Word totals resumed from stored offsets, committed exactly once with their offsets.

    Reading starts, per partition, at the greatest offset stored for this
    consumer (0 when none).  Each batch stages its word-count delta and the
    ranges of offsets read so far, and publishes both with one marker.  A failing
    batch publishes nothing and stops the query; the restarted query repeats the
    batch, and a batch already published is skipped.  ``fail_batch`` makes that
    batch fail after staging, to exercise the rollback path.  ``checkpoint``
    (default inside ``work``) may name a new folder, as after losing the old one:
    the run then reads everything again and takes in only what is missing.
    """
    work = work or new_job_dir(spark, "exactly_once_words")
    checkpoint = checkpoint or f"{work}/checkpoint"
    ledger = BatchLedger(spark, f"{work}/tables", checkpoint)
    stored = read_table(spark, folder, "offset_store").where(
        (F.col("app_id") == app_id) & (F.col("group_id") == group_id))
    start = resume_points(stored).select("topic", "kafka_partition", "start_offset")
    # One row per partition of one consumer: small, so the planner broadcasts it by its measured size.
    stream = read_stream(spark, folder, "word_log", files_per_batch)
    records = stream.join(start, ["topic", "kafka_partition"], "left").where(
        F.col("kafka_offset") >= F.coalesce(F.col("start_offset"), F.lit(0))).drop("start_offset")

    def stage_all(batch: DataFrame, batch_id: int) -> None:
        ledger.stage("totals", count_words(batch), batch_id)
        if fail_batch is not None and batch_id == fail_batch:
            raise RuntimeError(f"injected failure in batch {batch_id}")

    drain(records, checkpoint, lambda b, i: publish_unread(ledger, b, i, lambda rows: stage_all(rows, i)))
    totals = ledger.read("totals", WORDS_SCHEMA)
    return totals.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def compact_word_totals(spark: SparkSession, work: str) -> None:
    """Fold the published word-count deltas of a run in ``work`` into one base table."""
    BatchLedger(spark, f"{work}/tables").compact(
        "totals", WORDS_SCHEMA, lambda d: d.groupBy("word").agg(F.sum("occurrences").alias("occurrences")))


def committed_word_offsets(spark: SparkSession, work: str) -> DataFrame:
    """End offsets published by an exactly-once word-count run in ``work``."""
    return committed_offsets(BatchLedger(spark, f"{work}/tables"))
