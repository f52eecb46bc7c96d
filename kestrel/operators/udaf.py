"""A mergeable user-defined average, callable from SQL.

The aggregate follows the zero / reduce / merge / finish shape: every task
reduces its rows to one (sum, count) buffer per group with built-in partial
aggregation, the buffers are shuffled, and a registered pandas aggregate
merges them and finishes the mean.  The Python step only ever sees one buffer
per task and group, so a hot group never funnels its rows into one worker.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

MERGE_FUNCTION = "mean_merge"


def _mean_merge_udf():
    @pandas_udf("double")
    def mean_merge(sums: pd.Series, counts: pd.Series) -> float:
        """Merge (sum, count) buffers and finish: their mean, NaN when nothing was counted."""
        total = float(sums.fillna(0.0).sum())
        n = int(counts.fillna(0).sum())
        return total / n if n else float("nan")

    return mean_merge


def register(spark: SparkSession) -> str:
    """Register the merging average under :data:`MERGE_FUNCTION` for SQL text."""
    spark.udf.register(MERGE_FUNCTION, _mean_merge_udf())
    return MERGE_FUNCTION


def partial_buffers(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per-task (sum, count) buffers of ``value`` for each group, plus row counts.

    Grouping on the task's partition id keeps one buffer per task and group;
    Spark's own partial aggregation builds them before any shuffle.
    """
    return df.groupBy(*keys, F.spark_partition_id().alias("_task")).agg(
        F.sum(value).alias("buf_sum"), F.count(value).alias("buf_count"), F.count(F.lit(1)).alias("buf_rows"))


def average_by(spark: SparkSession, df: DataFrame, keys: list[str], value: str, out: str = "avg") -> DataFrame:
    """Mean of ``value`` per ``keys`` through the registered SQL aggregate (NaN when all null)."""
    name = register(spark)
    view = f"kestrel_buffers_{abs(hash((tuple(keys), value))) % 10**8}"
    partial_buffers(df, keys, value).createOrReplaceTempView(view)
    cols = ", ".join(f"`{k}`" for k in keys)
    on = " AND ".join(f"a.`{k}` <=> r.`{k}`" for k in keys)
    # A pandas aggregate cannot share its GROUP BY with built-in aggregates, so
    # the row counts come from a second grouping of the same (small) buffers.
    # Arrow turns a returned NaN into null, so the empty mean is restored here.
    return spark.sql(
        f"SELECT {', '.join(f'a.`{k}`' for k in keys)}, r.rows, a.`{out}` "
        f"FROM (SELECT {cols}, coalesce({name}(buf_sum, buf_count), double('NaN')) AS `{out}` "
        f"FROM {view} GROUP BY {cols}) a "
        f"JOIN (SELECT {cols}, CAST(sum(buf_rows) AS BIGINT) AS rows FROM {view} GROUP BY {cols}) r ON {on}")
