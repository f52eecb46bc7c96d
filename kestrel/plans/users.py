"""User-table and catalog profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.dates import age_in_years
from kestrel.operators.ordering import zip_by_order
from kestrel.sources.tables import read_table

DEFAULT_AS_OF = "2026-03-16"


def ages(users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whole-day age (days div 365) on ``as_of``; null without a valid yyyy-MM-dd birthday."""
    return users.select("id", age_in_years(F.col("birthday"), as_of).alias("age"))


def unpivot_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """One (column_name, value) pair per cell of ``columns``, values as text."""
    cast = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return cast.unpivot([], columns, "column_name", "value")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of each stored value per column; null is a value of its own."""
    return unpivot_text(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def categories(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sorted distinct non-null values and the null count of each column.

    Values are made distinct per column before they are gathered, so each
    column's array holds one entry per category.
    """
    pairs = unpivot_text(df, columns)
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    values = distinct.groupBy("column_name").agg(F.sort_array(F.collect_list("value")).alias("values"))
    nulls = pairs.groupBy("column_name").agg(F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"))
    return nulls.join(values, "column_name", "left").select(
        "column_name", F.coalesce("values", F.array().cast("array<string>")).alias("values"), "nulls")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def user_age_profile(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each user's whole-day age on ``as_of``."""
    return ages(read_table(spark, folder, "user_info"), as_of)


def column_value_counts(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("gender", "user_level")) -> DataFrame:
    """Frequency of each stored value in ``columns`` of the user table."""
    return value_counts(read_table(spark, folder, "user_info"), list(columns))


def column_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values and null count of each text column of the device catalog."""
    return categories(read_table(spark, folder, "device_catalog"), ["device_type", "type_name", "category"])


def zip_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Users by id beside users by newest creation, paired by position."""
    users = read_table(spark, folder, "user_info")
    a = users.select(F.col("id").alias("left_id"))
    b = users.select(F.col("id").alias("right_id"), "create_time")
    z = zip_by_order(a, [F.col("left_id").asc()], b,
                     [F.col("create_time").desc_nulls_last(), F.col("right_id").asc()])
    return z.select("pos", "left_id", "right_id")
