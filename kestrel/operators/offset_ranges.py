"""Sets of log offsets as ranges: without gaps, one range per partition holds them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources.messages import RECORD_KEY

RANGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
])
PARTITION = ["topic", "kafka_partition"]
BLOCK = 65_536  # offsets that one task compares or joins at least


def ranges_of(records: DataFrame) -> DataFrame:
    """Half-open ranges of the offsets present, cut at every ``BLOCK`` offsets so that a large partition is shared out."""
    block = F.floor(F.col("kafka_offset") / BLOCK)
    offsets = records.select(*RECORD_KEY).distinct().withColumn("block", block)
    order = Window.partitionBy(*PARTITION, "block").orderBy("kafka_offset")
    runs = offsets.withColumn("run", F.col("kafka_offset") - F.row_number().over(order))
    found = runs.groupBy(*PARTITION, "block", "run").agg(
        F.min("kafka_offset").alias("from_offset"), (F.max("kafka_offset") + 1).alias("until_offset"))
    return found.select(*RANGES_SCHEMA.fieldNames())


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible: those that touch or overlap become one."""
    order = Window.partitionBy(*PARTITION).orderBy("from_offset", "until_offset")
    before = F.max("until_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("opens", F.coalesce((F.col("from_offset") > before).cast("int"), F.lit(1)))
    numbered = marked.withColumn("nth", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PARTITION, "nth").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")).drop("nth")


def unread(records: DataFrame, taken: DataFrame) -> DataFrame:
    """Records outside the ranges ``taken``, each once.

    Only ranges between the smallest and largest offset at hand matter.  They are
    cut into blocks, and each record is compared with those of its block.
    """
    block = lambda offset: F.floor(offset / BLOCK)
    span = records.groupBy(*PARTITION).agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"))
    near = taken.join(span, PARTITION).where((F.col("from_offset") <= F.col("high")) & (F.col("until_offset") > F.col("low")))
    cut = near.select(
        F.col("topic").alias("_topic"), F.col("kafka_partition").alias("_partition"), "from_offset", "until_offset",
        F.explode(F.sequence(block(F.greatest("from_offset", "low")), block(F.least(F.col("until_offset") - 1, "high")))).alias("_block"))
    offset = F.col("kafka_offset")
    known = ((F.col("topic") == F.col("_topic")) & (F.col("kafka_partition") == F.col("_partition")) & (block(offset) == F.col("_block"))
             & (offset >= F.col("from_offset")) & (offset < F.col("until_offset")))
    return records.distinct().join(cut, known, "left_anti")


def count_from(starts: DataFrame, ranges: DataFrame) -> DataFrame:
    """``starts`` with ``pending``, the number of offsets in ``ranges`` at or above ``start_offset``.

    One sweep per partition over the starts and the disjoint ranges, in place of
    comparing each start with each range.
    """
    columns = [F.col(c) for c in starts.columns]
    ends = ranges.select(*PARTITION, F.col("from_offset").alias("at"), (F.col("until_offset") - F.col("from_offset")).alias("size"), "until_offset",
                         F.lit(None).cast(starts.schema).alias("start"))
    asked = starts.select(*PARTITION, F.col("start_offset").alias("at"), F.lit(0).cast("bigint").alias("size"),
                          F.lit(None).cast("bigint").alias("until_offset"), F.struct(*columns).alias("start"))
    order = Window.partitionBy(*PARTITION).orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    below = Window.partitionBy(*PARTITION).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    swept = ends.unionByName(asked).withColumn("above", F.sum("size").over(order)).withColumn("reached", F.max("until_offset").over(below))
    rest = F.greatest(F.coalesce(F.col("reached") - F.col("at"), F.lit(0)), F.lit(0))
    return swept.where(F.col("start").isNotNull()).select("start.*", (F.col("above") + rest).alias("pending"))
