"""Jobs built on user-defined code: a mergeable SQL average and external commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.udaf import average_by
from kestrel.plans.orders import latest_orders
from kestrel.plans.words import load_word_records

DEFAULT_COMMAND = "tr [:lower:] [:upper:]"


def order_amount_average(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-order count and mean amount per province via the registered SQL average."""
    avg = average_by(spark, latest_orders(spark, folder), ["province_id"], "total_amount", "avg_amount")
    return avg.select("province_id", F.col("rows").alias("orders"), "avg_amount")


def pipe_through(df: DataFrame, column: str, command: str, buckets: int | None, keys: list[str]) -> DataFrame:
    """Send each bucket of ``column`` values through one run of ``command``.

    Rows are hash-partitioned on ``keys`` into ``buckets`` partitions (null: as
    many as the data needs), each partition's values are written to the command's
    standard input one per line, and its output lines come back as rows.  A
    command that fails, fails the job.  This is the one job that needs the RDD
    API: Spark's ``pipe`` runs one process per partition.
    """
    filled = df.where(F.col(column).isNotNull())
    lines = (filled.repartition(buckets, *keys) if buckets else filled.repartition(*keys)).select(
        F.regexp_replace(F.col(column), r"[\r\n]", " ").alias("v"))
    out = lines.rdd.map(lambda r: r[0]).pipe(command, checkCode=True)
    return df.sparkSession.createDataFrame(out.map(lambda s: (s,)), "line string")


def pipe_partitions(spark: SparkSession, folder: str, command: str = DEFAULT_COMMAND, buckets: int | None = None) -> DataFrame:
    """Word-log lines upper-cased by an external command, one process per bucket of partitions."""
    records = load_word_records(spark, folder)
    return pipe_through(records, "value", command, buckets,
                        ["kafka_partition", "kafka_offset"])
