"""Aggregates whose answer depends on a bucketing of the rows.

A zero value that enters once per bucket (as in per-partition folds) is made
explicit: the caller names the bucket column, so the result no longer depends
on how Spark happens to slice the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_by_key(df: DataFrame, key: str, value: str, bucket: str, zero: int = 0) -> DataFrame:
    """Per key: sum of ``value`` plus ``zero`` once for every bucket holding the key.

    Two grouping levels: (key, bucket) partial sums, then per key.
    """
    per_bucket = df.groupBy(key, bucket).agg(F.sum(value).alias("_s"))
    return per_bucket.groupBy(key).agg(
        (F.sum("_s") + F.lit(zero) * F.count(F.lit(1))).cast("bigint").alias("folded"))


def aggregate_with_zero(values: DataFrame, value: str, buckets: int, zero: int = 0) -> DataFrame:
    """Whole-table sum plus ``zero`` once per bucket and once more for the final merge."""
    return values.agg((F.coalesce(F.sum(value), F.lit(0)) + F.lit(zero) * F.lit(buckets + 1))
                      .cast("bigint").alias("total"))


def scale_in_bucket(df: DataFrame, value: str, bucket: str, target: int, factor: int = 3) -> DataFrame:
    """Multiply ``value`` by ``factor`` in rows of bucket ``target``; others unchanged."""
    return df.withColumn("value", F.when(F.col(bucket) == target, F.col(value) * factor).otherwise(F.col(value)))
