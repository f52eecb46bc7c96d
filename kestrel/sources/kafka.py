"""Kafka topics as message-record DataFrames.

These need Spark's Kafka connector on the classpath.  Records come out with
the columns of the landed message logs (``topic, kafka_partition,
kafka_offset, kafka_ts, key, value`` as text), so every job here runs on a
live topic as it does on a landed log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_messages(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def starting_offsets(positions: DataFrame) -> DataFrame:
    """(app_id, group_id, topic, starting_offsets): every consumer's positions as the reader's ``startingOffsets`` JSON.

    ``positions`` has one row per consumer and partition of its topic.  The
    reader wants all partitions named; a null ``start_offset`` becomes -2, the
    earliest record.
    """
    entry = F.struct(F.col("kafka_partition"), F.coalesce("start_offset", F.lit(-2)).cast("bigint").alias("offset"))
    per_consumer = positions.groupBy("app_id", "group_id", "topic").agg(F.sort_array(F.collect_list(entry)).alias("at"))
    offsets = F.map_from_entries(F.transform("at", lambda e: F.struct(e["kafka_partition"].cast("string"), e["offset"])))
    return per_consumer.select("app_id", "group_id", "topic", F.to_json(F.create_map("topic", offsets)).alias("starting_offsets"))


def read_kafka_stream(spark: SparkSession, servers: str, topics: list[str],
                      offsets: str | None = None, **options: str) -> DataFrame:
    """Subscribe to ``topics``; ``offsets`` is a ``startingOffsets`` value (JSON or earliest/latest)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)))
    if offsets:
        reader = reader.option("startingOffsets", offsets)
    for k, v in options.items():
        reader = reader.option(k, v)
    return _as_messages(reader.load())


def write_kafka(records: DataFrame, servers: str, topic: str | None = None) -> None:
    """Write ``key``/``value`` records (a ``topic`` column or the given topic) in one batch."""
    writer = records.select(*[c for c in ("topic", "key", "value") if c in records.columns]).write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()
