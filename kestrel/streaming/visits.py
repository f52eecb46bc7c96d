"""Visits of users, cut from the live click stream, with the orders they led to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import new_job_dir
from kestrel.streaming.ledger import BatchLedger
from kestrel.streaming.offsets import publish_unread
from kestrel.streaming.orders import both_logs, clicks_and_orders
from kestrel.streaming.runner import drain

SPANS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("slot", T.LongType()),
    T.StructField("first_ts", T.TimestampType()),
    T.StructField("last_ts", T.TimestampType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("ads", T.ArrayType(T.LongType())),
])
ORDERED_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("o_user", T.LongType()),
    T.StructField("create_ts", T.TimestampType()),
])


def _slot(ts: Column, gap: int) -> Column:
    return F.floor(F.unix_micros(ts) / (gap * 1_000_000))


def click_spans(clicks: DataFrame, gap: int) -> DataFrame:
    """Clicks folded per user and slot of ``gap`` seconds; two clicks in one slot always belong to one visit."""
    return clicks.groupBy("user_id", _slot(F.col("click_ts"), gap).alias("slot")).agg(
        F.min("click_ts").alias("first_ts"), F.max("click_ts").alias("last_ts"), F.count(F.lit(1)).alias("clicks"), F.collect_set("ad_id").alias("ads"))


def merge_spans(spans: DataFrame) -> DataFrame:
    """One span per user and slot from those of several batches, in any order."""
    return spans.groupBy("user_id", "slot").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("clicks").alias("clicks"),
        F.array_distinct(F.flatten(F.collect_list("ads"))).alias("ads"))


def visits_of(spans: DataFrame, created: DataFrame, gap: int) -> DataFrame:
    """Visits from merged ``spans``, with the orders that ``created`` holds from their start until ``gap`` seconds after their end."""
    in_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_time))
    opened = spans.withColumn("opens", F.when(pause < gap * 1_000_000, 0).otherwise(1))
    visits = opened.withColumn("visit", F.sum("opens").over(in_time)).groupBy("user_id", "visit").agg(
        F.min("first_ts").alias("visit_start"), F.max("last_ts").alias("visit_end"), F.sum("clicks").alias("clicks"),
        F.size(F.array_distinct(F.flatten(F.collect_list("ads")))).cast("bigint").alias("ads"))
    # An order looks for its visit in its own slot.
    until = F.col("visit_end") + F.make_dt_interval(secs=F.lit(gap))
    slots = F.explode(F.sequence(_slot(F.col("visit_start"), gap), _slot(until, gap))).alias("slot")
    orders = created.distinct().select("order_id", "o_user", "create_ts", _slot(F.col("create_ts"), gap).alias("o_slot"))
    during = (F.col("user_id") == F.col("o_user")) & (F.col("slot") == F.col("o_slot")) & (F.col("create_ts") >= F.col("visit_start")) & (F.col("create_ts") < until)
    return visits.select("*", slots).join(orders, during, "left").groupBy("user_id", "visit_start", "visit_end", "clicks", "ads").agg(
        F.count_distinct("order_id").alias("orders"))


def user_visits(spark: SparkSession, folder: str, work: str | None = None, files_per_batch: int | None = None, gap: int = 1800) -> DataFrame:
    """Visits per user over the live logs; a pause of ``gap`` seconds or more ends a visit.

    A late click may join two visits, so visits are never final.  Each batch
    publishes spans of clicks, which merge in any order and grow with the time that
    users are active instead of with their clicks; visits are told from them when
    the result is read.
    """
    work = work or new_job_dir(spark, "user_visits")
    ledger = BatchLedger(spark, f"{work}/tables", f"{work}/checkpoint")

    def stage_all(batch: DataFrame, batch_id: int) -> None:
        clicks, created = clicks_and_orders(batch)
        ledger.stage("spans", click_spans(clicks, gap), batch_id)
        ledger.stage("created", created.distinct(), batch_id)

    drain(both_logs(spark, folder, ("click_log", "order_log"), files_per_batch), f"{work}/checkpoint",
          lambda b, i: publish_unread(ledger, b, i, lambda rows: stage_all(rows, i)))
    return visits_of(merge_spans(ledger.read("spans", SPANS_SCHEMA)), ledger.read("created", ORDERED_SCHEMA), gap)


def compact_visits(spark: SparkSession, work: str) -> None:
    """Fold the published spans and orders of a visit run into one base each."""
    ledger = BatchLedger(spark, f"{work}/tables")
    ledger.compact("spans", SPANS_SCHEMA, merge_spans)
    ledger.compact("created", ORDERED_SCHEMA, DataFrame.distinct)
