"""Range joins: match sorted keys to half-open ranges [start, stop).

Spark has no range-join strategy; a plain non-equi join compares every key with
every range.  Here all keys and bounds get positions in one total order, and
positions form blocks of 1, 16, 256 and 4096.  Each range is cut into the largest
blocks that lie wholly inside it, each key names the one block of every size that
holds it, and the two meet on an ordinary equi-join.  No pair needs a further
check, so the work grows with keys, ranges and output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import number_rows

SIZES = [16 ** level for level in range(4)]


def _blocks(size: int, first: Column, end: Column) -> Column:
    """Blocks ``first`` to ``end - 1`` of one size; none if there are no such."""
    found = F.transform(F.sequence(first, F.greatest(first, end - 1)), lambda b: F.struct(F.lit(size).alias("size"), b.alias("block")))
    return F.when(end > first, found).otherwise(F.slice(found, 1, 0))


def _cover(low: Column, high: Column) -> Column:
    """The largest blocks that together hold the positions from ``low`` to ``high - 1``."""
    parts = []
    for size in SIZES:
        first, end = F.ceil(low / size).cast("bigint"), F.floor(high / size).cast("bigint")
        if size == SIZES[-1]:
            parts.append(_blocks(size, first, end))
        else:
            # Blocks of the next size take the middle, if any fits.
            next_first, next_end = F.ceil(low / (size * 16)).cast("bigint") * 16, F.floor(high / (size * 16)).cast("bigint") * 16
            fits = next_first < next_end
            parts += [_blocks(size, first, F.when(fits, next_first).otherwise(end)), _blocks(size, F.when(fits, next_end).otherwise(end), end)]
    return F.concat(*parts)


def keys_in_ranges(keys: DataFrame, key: str, ranges: DataFrame, start: str, stop: str) -> DataFrame:
    """Each distinct ``key`` beside the rows of ``ranges`` with ``start <= key < stop``.

    A null ``stop`` means no upper bound; a null key or start matches nothing.
    ``ranges`` must not have a column named ``key``.
    """
    own = keys.select(F.col(key).alias("k"), F.lit(True).alias("own"))
    bounds = ranges.select(F.explode(F.array(start, stop)).alias("k"), F.lit(False).alias("own"))
    known = own.union(bounds).where("k is not null").groupBy("k").agg(F.max("own").alias("own"))
    places = number_rows(known, "k")
    end = places.count() + 1
    low = places.select(F.col("k").alias(start), F.col("pos").alias("_low"))
    high = places.select(F.col("k").alias(stop), F.col("pos").alias("_high"))
    placed = ranges.join(low, start).join(high, stop, "left").withColumn("_high", F.coalesce("_high", F.lit(end)))
    covers = placed.select(*ranges.columns, F.explode(_cover(F.col("_low"), F.col("_high"))).alias("_b")).select(*ranges.columns, "_b.*")
    holders = F.array(*[F.struct(F.lit(size).alias("size"), F.floor(F.col("pos") / size).cast("bigint").alias("block")) for size in SIZES])
    held = places.where("own").select(F.col("k").alias(key), F.explode(holders).alias("_b")).select(key, "_b.*")
    return held.join(covers, ["size", "block"]).select(key, *ranges.columns)


def range_join(points: DataFrame, key: str, ranges: DataFrame, start: str, stop: str) -> DataFrame:
    """Inner join of ``points`` with ``ranges`` where ``start <= key < stop``, as in ``keys_in_ranges``."""
    return points.join(keys_in_ranges(points, key, ranges, start, stop), key)
