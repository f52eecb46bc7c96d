"""Items that often occur together: for each item, the others that share the most baskets with it.

Small baskets are joined with themselves and their pairs counted.  A basket of
more than ``wide`` items would make too many pairs, so wide baskets are compared
by classes instead: items that lie in the same wide baskets form a class, and
classes share what their baskets have in common.  The best ``k`` partners of an
item are then among its pairs from small baskets and the ``k`` best by wide ones
alone, since every other item is beaten by those ``k`` in any sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WIDE = 200


def _shared_by_classes(classes: DataFrame) -> DataFrame:
    """(class, other, overlap): how many wide baskets two classes of items have in common."""
    held = classes.select("class", F.explode("class").alias("basket"))
    other = held.select(F.col("class").alias("other"), "basket")
    return held.join(other, "basket").groupBy("class", "other").agg(F.count(F.lit(1)).alias("overlap"))


def best_partners(lines: DataFrame, k: int = 10, wide: int = WIDE) -> DataFrame:
    """(item, rank, partner, shared, share) from ``lines`` (basket, item), which may repeat; nulls count for nothing.

    ``shared`` counts the baskets that hold both, ``share`` is its part of all
    baskets with the item.  Equal counts are ranked by partner.
    """
    held = lines.select("basket", "item").where("basket IS NOT NULL AND item IS NOT NULL").distinct()
    large = held.groupBy("basket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > wide).select("basket")
    small = held.join(large, "basket", "left_anti")
    pairs = small.join(small.select("basket", F.col("item").alias("partner")), "basket").where("item != partner") \
        .groupBy("item", "partner").agg(F.count(F.lit(1)).alias("pairs"))

    member = held.join(large, "basket", "left_semi").groupBy("item").agg(F.sort_array(F.collect_set("basket")).alias("class"))
    overlaps = _shared_by_classes(member.select("class").distinct())
    first = Window.partitionBy("class").orderBy("item")
    heads = member.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1).select(F.col("class").alias("other"), F.col("item").alias("partner"))
    best = Window.partitionBy("class").orderBy(F.desc("overlap"), "partner")
    likely = overlaps.join(heads, "other").withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1)
    candidates = member.join(likely.select("class", "partner"), "class").where("item != partner").select("item", "partner", F.lit(0).cast("bigint").alias("pairs"))

    both = pairs.unionByName(candidates).groupBy("item", "partner").agg(F.sum("pairs").alias("pairs"))
    placed = both.join(member, "item", "left").join(member.select(F.col("item").alias("partner"), F.col("class").alias("other")), "partner", "left")
    counted = placed.join(overlaps, ["class", "other"], "left").select("item", "partner", (F.col("pairs") + F.coalesce("overlap", F.lit(0))).alias("shared"))
    order = Window.partitionBy("item").orderBy(F.desc("shared"), "partner")
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    baskets = held.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    return ranked.join(baskets, "item").select("item", "rank", "partner", "shared", (F.col("shared") / F.col("baskets")).alias("share"))
