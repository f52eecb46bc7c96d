"""Streaming ad-click jobs: ingest, running totals and the blacklist loop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.records import CLICK_COLUMNS, parse_clicks, rows_where
from kestrel.plans.adclicks import DEFAULT_THRESHOLD, daily_counts
from kestrel.session import new_job_dir
from kestrel.sources.tables import read_stream
from kestrel.streaming.common import keep_totals
from kestrel.streaming.ledger import BatchLedger
from kestrel.streaming.offsets import committed_offsets, publish_unread
from kestrel.streaming.runner import drain

CLICK_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("click_ts", T.TimestampType()),
    T.StructField("day", T.DateType()),
    T.StructField("area", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("value", T.StringType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("clicks", T.LongType()),
])
BLACKLIST_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("first_day", T.DateType())])
TOTALS_SCHEMA = T.StructType([T.StructField("ad_id", T.LongType()), T.StructField("clicks", T.LongType())])


def click_log_ingest(spark: SparkSession, folder: str, work: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Stream the click log into a day-partitioned click table and a quarantine.

    Each batch stages its valid clicks (partitioned by day), its rejected
    records and the offsets read so far, then commits them together; a restart from the
    checkpoint neither loses nor repeats a record.
    """
    work = work or new_job_dir(spark, "click_ingest")
    ledger = BatchLedger(spark, f"{work}/tables", f"{work}/checkpoint")
    stream = read_stream(spark, folder, "click_log", files_per_batch)

    def stage_all(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_clicks(batch)
        ledger.stage("clicks", rows_where(parsed, CLICK_COLUMNS), batch_id, ["day"])
        ledger.stage("quarantine", rows_where(parsed, QUARANTINE_SCHEMA.fieldNames(), keep=False), batch_id)

    drain(stream, f"{work}/checkpoint", lambda b, i: publish_unread(ledger, b, i, lambda rows: stage_all(rows, i)))
    return ledger.read("clicks", CLICK_SCHEMA)


def ad_click_blacklist_stream(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD,
                              work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The blacklist loop over the click stream.

    Every batch: drop clicks of users on the blacklist committed before it, add
    the rest to the stored (day, user, ad) counts, and list every user whose
    stored count reaches ``threshold``.  Counts, new blacklist entries and end
    offsets are committed together, so a replayed batch changes nothing.  Only
    stored counts of the keys the batch touches are re-read.
    """
    work = work or new_job_dir(spark, "blacklist_stream")
    ledger = BatchLedger(spark, f"{work}/tables", f"{work}/checkpoint")
    stream = read_stream(spark, folder, "click_log", files_per_batch)

    def stage_all(batch: DataFrame, batch_id: int) -> None:
        clicks = rows_where(parse_clicks(batch), CLICK_COLUMNS)
        listed = ledger.read("blacklist", BLACKLIST_SCHEMA, upto=batch_id).select("user_id").distinct()
        kept = clicks.join(listed, "user_id", "left_anti")
        delta = daily_counts(kept).persist()
        try:
            # Only the days this batch touches are read back: a handful of
            # values per batch, used as a partition filter on the stored counts.
            days = [r["day"] for r in delta.select("day").distinct().collect()]
            stored = ledger.read("counts", COUNTS_SCHEMA, upto=batch_id).where(F.col("day").isin(days))
            touched = stored.join(delta.select("day", "user_id", "ad_id"), ["day", "user_id", "ad_id"], "left_semi")
            totals = touched.unionByName(delta).groupBy("day", "user_id", "ad_id").agg(
                F.sum("clicks").alias("clicks"))
            reached = totals.where(F.col("clicks") >= threshold).groupBy("user_id").agg(
                F.min("day").alias("first_day"))
            new_users = reached.join(listed, "user_id", "left_anti")
            # Partitioned by day, so the next batches re-read only the days they touch.
            ledger.stage("counts", delta, batch_id, ["day"])
            ledger.stage("blacklist", new_users, batch_id)
        finally:
            delta.unpersist()

    drain(stream, f"{work}/checkpoint", lambda b, i: publish_unread(ledger, b, i, lambda rows: stage_all(rows, i)))
    return ledger.read("blacklist", BLACKLIST_SCHEMA).select("user_id").distinct()


def stored_daily_counts(spark: SparkSession, work: str) -> DataFrame:
    """The committed (day, user, ad) counts of a blacklist loop run in ``work``."""
    deltas = BatchLedger(spark, f"{work}/tables").read("counts", COUNTS_SCHEMA)
    return deltas.groupBy("day", "user_id", "ad_id").agg(F.sum("clicks").alias("clicks"))


def compact_daily_counts(spark: SparkSession, work: str) -> None:
    """Fold the published count deltas of a blacklist loop into one base, kept partitioned by day."""
    ledger = BatchLedger(spark, f"{work}/tables")
    ledger.compact("counts", COUNTS_SCHEMA,
                   lambda d: d.groupBy("day", "user_id", "ad_id").agg(F.sum("clicks").alias("clicks")), ["day"])


def stored_offsets(spark: SparkSession, work: str) -> DataFrame:
    return committed_offsets(BatchLedger(spark, f"{work}/tables"))


def ad_running_click_totals(spark: SparkSession, folder: str, work: str | None = None,
                            files_per_batch: int | None = None, output_mode: str = "complete") -> DataFrame:
    """Running clicks per ad; after every batch all known ads are published.

    In complete mode the newest table of all ads is the answer; in update mode
    each ad's row from the last batch that changed it.
    """
    work = work or new_job_dir(spark, "ad_totals")
    ledger = BatchLedger(spark, f"{work}/tables", f"{work}/checkpoint")

    def clicks_per_ad(records: DataFrame) -> DataFrame:
        return rows_where(parse_clicks(records), ["ad_id"]).groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"))

    keep_totals(read_stream(spark, folder, "click_log", files_per_batch), ledger, f"{work}/checkpoint", clicks_per_ad, TOTALS_SCHEMA)
    if output_mode == "complete":
        return ledger.latest("totals", TOTALS_SCHEMA)
    changes = ledger.read("changes", TOTALS_SCHEMA, with_batch=True)
    return changes.groupBy("ad_id").agg(F.max_by("clicks", "batch_id").alias("clicks"))
