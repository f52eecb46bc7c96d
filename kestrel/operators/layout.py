"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_per_partition(df: DataFrame) -> DataFrame:
    """Row count of each non-empty partition of ``df``, to see skew after a repartition."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def rows_per_hash_partition(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Row count of each of the ``n`` partitions that :func:`hash_partition` would fill, without moving a row."""
    return df.groupBy(F.pmod(F.hash(*keys), F.lit(n)).alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def hash_partition(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Send equal keys to the same of ``n`` partitions (Spark's murmur3 hash)."""
    return df.repartition(n, *keys)


def partition_by_id(df: DataFrame, n: int, partition_id) -> DataFrame:
    """Place each row in the partition given by an integer expression in ``[0, n)``."""
    return df.repartitionById(n, partition_id)
