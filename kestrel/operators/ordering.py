"""Total orders and positions computed across the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def number_rows(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``pos``, the 1-based position of each row in the total order ``order``.

    The sort range-partitions by sampled bounds, so no single task holds the
    data.  The sorted result is checkpointed to pin its partitions; each row's
    position is then the number of rows in earlier partitions (a one-row-per-
    partition table, broadcast) plus its index inside its own partition.
    """
    ordered = df.orderBy(*order).checkpoint()
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    pos = F.col("_before") + F.col("_mono").bitwiseAND(F.lit(_ROW_INDEX_MASK)) + 1
    return tagged.join(F.broadcast(before), "_part").select(*df.columns, pos.cast("bigint").alias("pos"))


def zip_by_order(left: DataFrame, left_order: list, right: DataFrame, right_order: list) -> DataFrame:
    """Pair the rows of two orderings by position; lengths must match.

    Both sides are numbered with :func:`number_rows` and joined on the
    position, an evenly spread equi-join.
    """
    a = number_rows(left, *left_order)
    b = number_rows(right, *right_order)
    n_a, n_b = a.count(), b.count()
    if n_a != n_b:
        raise ValueError(f"cannot zip orderings of different lengths ({n_a} and {n_b})")
    return a.join(b, "pos")
