"""Nearest rows in time with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT = 3_600_000_000


def nearest_gap(rows: DataFrame, others: DataFrame, key: str, at: str, slot: int = SLOT) -> DataFrame:
    """``rows`` with ``gap``, the smallest distance of ``at`` to that of any row in ``others`` with the same ``key``.

    ``at`` is a whole number in both; ``gap`` is null where ``others`` lacks the
    key, and a null key matches nothing.  Within a slot of time each row looks at
    the closest neighbours before and after it; what lies in other slots comes
    from their first and last rows.  A key with very many rows is thus spread
    over its slots.
    """
    place = F.floor(F.col(at) / slot).alias("_slot")
    points = others.where(F.col(key).isNotNull()).select(key, at).distinct()
    both = rows.select(key, at, place, F.lit(None).cast("bigint").alias("_other"), F.struct(*rows.columns).alias("_row")).unionByName(
        points.select(key, at, place, F.col(at).alias("_other"), F.lit(None).cast(rows.schema).alias("_row")))

    slots = both.groupBy(key, "_slot").agg(F.min("_other").alias("_first"), F.max("_other").alias("_last"))
    order = Window.partitionBy(key).orderBy("_slot")
    around = slots.select(
        F.col(key).alias("_key"), F.col("_slot").alias("_place"),
        F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("_first").over(order.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
    ).where("_before IS NOT NULL OR _after IS NOT NULL")

    inside = Window.partitionBy(key, "_slot").orderBy(at)
    seen = both.withColumn("_earlier", F.max("_other").over(inside.rangeBetween(Window.unboundedPreceding, Window.currentRow))) \
        .withColumn("_later", F.min("_other").over(inside.rangeBetween(Window.currentRow, Window.unboundedFollowing))).where("_row IS NOT NULL")
    joined = around.join(seen, (F.col("_key") == F.col(key)) & (F.col("_place") == F.col("_slot")), "right")
    gap = F.least(F.col(at) - F.coalesce("_earlier", "_before"), F.coalesce("_later", "_after") - F.col(at))
    return joined.select("_row.*", gap.alias("gap"))
