"""Bucket-aware aggregates over the click log, with the log partition as the bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.records import parse_clicks
from kestrel.operators.buckets import fold_by_key, scale_in_bucket
from kestrel.plans.adclicks import load_clicks
from kestrel.sources.messages import distinct_records
from kestrel.sources.tables import read_table


def fold_by_key_zero(spark: SparkSession, folder: str, zero: int = 10) -> DataFrame:
    """Clicks per ad plus ``zero`` once for every log partition holding the ad's clicks."""
    clicks = load_clicks(spark, folder, ["ad_id", "kafka_partition"]).withColumn("one", F.lit(1))
    return fold_by_key(clicks, "ad_id", "one", "kafka_partition", zero)


def aggregate_global_zero(spark: SparkSession, folder: str, zero: int = 10) -> DataFrame:
    """Sum of ad ids over valid clicks plus ``zero`` per log partition and once more.

    One pass: buckets are counted over all records, the sum over the valid ones.
    """
    records = parse_clicks(distinct_records(read_table(spark, folder, "click_log")))
    agg = records.agg(
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("ad_id"))), F.lit(0)).alias("s"),
        F.count_distinct("kafka_partition").alias("b"),
    )
    return agg.select((F.col("s") + F.lit(zero) * (F.col("b") + 1)).cast("bigint").alias("total"))


def bucket_scaled_values(spark: SparkSession, folder: str, target: int = 1) -> DataFrame:
    """Each valid click's ad id, tripled in log partition ``target``."""
    clicks = load_clicks(spark, folder)
    return scale_in_bucket(clicks, "ad_id", "kafka_partition", target).select(
        "kafka_partition", "kafka_offset", "value")
