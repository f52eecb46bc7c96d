"""Stretches of rows that share a value, in an order of their own per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_runs(rows: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """Add ``run``, the number from 1 of each stretch of equal ``value`` (null equals null) within ``keys``."""
    ordered = Window.partitionBy(*keys).orderBy(*order)
    same = F.lag(value).over(ordered).eqNullSafe(F.col(value)) & (F.row_number().over(ordered) > 1)
    marked = rows.withColumn("_opens", F.when(same, 0).otherwise(1))
    return marked.withColumn("run", F.sum("_opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).drop("_opens")


def fold_runs(rows: DataFrame, keys: list[str], slot: Column, order: list[str], value: str, totals: dict[str, tuple]) -> DataFrame:
    """One row per stretch of equal ``value``: keys, ``run``, value, and the ``totals``.

    Each total names how to aggregate a column of ``rows`` within a slot of time
    and then over slots, such as ``(F.count, F.sum)``.  Folding within ``slot``
    first spreads a key with very many rows over several tasks.  ``slot`` must not
    fall as the rows go on in ``order``.
    """
    start = F.min(F.struct(*order)).alias("_start")
    within = number_runs(rows.withColumn("_slot", slot), [*keys, "_slot"], order, value).groupBy(*keys, "_slot", "run", value).agg(
        start, *[first(column).alias(name) for name, (column, first, _) in totals.items()])
    return number_runs(within.drop("run"), keys, ["_start"], value).groupBy(*keys, "run", value).agg(
        *[then(name).alias(name) for name, (_, _, then) in totals.items()])
