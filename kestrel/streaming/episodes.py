"""Overload episodes of devices, from a stream of sensor lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.records import parse_device_lines, rows_where
from kestrel.operators.runs import fold_runs
from kestrel.session import new_job_dir
from kestrel.sources.files import read_json, read_line_stream
from kestrel.sources.tables import SCHEMAS
from kestrel.streaming.ledger import BatchLedger
from kestrel.streaming.runner import drain

READINGS_SCHEMA = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("signal", T.DoubleType()),
    T.StructField("day", T.IntegerType()),
])
LAST_SECOND = 4_102_444_800  # 2100-01-01: later times were sent in another unit


def strongest(readings: DataFrame) -> DataFrame:
    """The largest signal of each device, type and time.  Merging such rows again, in any order, changes nothing."""
    return readings.groupBy("device", "device_type", "event_ts", "day").agg(F.max("signal").alias("signal"))


def overloads(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Longest stretches of readings above the rated signal of their type, and the time of the reading that ended each."""
    rated = catalog.where(F.col("rated_signal").isNotNull()).select("device_type", "rated_signal")
    judged = readings.join(rated, "device_type").withColumn("above", F.col("signal") > F.col("rated_signal"))
    runs = fold_runs(judged, ["device", "device_type"], F.col("day"), ["event_ts"], "above", {
        "started_at": ("event_ts", F.min, F.min), "ended_at": ("event_ts", F.max, F.max),
        "readings": ("signal", F.count, F.sum), "peak_signal": ("signal", F.max, F.max)})
    cleared = F.lead("started_at").over(Window.partitionBy("device", "device_type").orderBy("run"))
    return runs.withColumn("cleared_at", cleared).where("above").select(
        "device", "device_type", "started_at", "ended_at", "cleared_at", "readings", "peak_signal")


def overload_episodes(spark: SparkSession, lines_folder: str, catalog_folder: str, work: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Every episode in the text files that arrive in ``lines_folder``, rated by the JSON files in ``catalog_folder``.

    Each batch publishes its strongest readings.  A reading that comes late may
    split, join or prolong episodes, so they are told from all published readings
    when the result is read; repeated lines and batches add nothing.
    """
    work = work or new_job_dir(spark, "overload_episodes")
    ledger = BatchLedger(spark, f"{work}/tables", f"{work}/checkpoint")

    def stage(batch: DataFrame, batch_id: int) -> None:
        valid = rows_where(parse_device_lines(batch.select(F.col("value").alias("line"))), ["device", "device_type", "signal", "event_ts"])
        seconds = F.unix_seconds("event_ts")
        dated = valid.where(seconds < LAST_SECOND).withColumn("day", F.floor(seconds / 86400).cast("int"))
        ledger.stage("readings", strongest(dated), batch_id, ["day"])

    drain(read_line_stream(spark, lines_folder, files_per_batch), f"{work}/checkpoint",
          lambda b, i: ledger.publish(b, i, lambda rows: stage(rows, i)))
    return overloads(strongest(ledger.read("readings", READINGS_SCHEMA)), read_json(spark, catalog_folder, SCHEMAS["device_catalog"]))


def compact_readings(spark: SparkSession, work: str) -> None:
    """Fold the published readings of an episode run into one base, kept by day."""
    BatchLedger(spark, f"{work}/tables").compact("readings", READINGS_SCHEMA, strongest, ["day"])
