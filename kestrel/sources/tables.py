"""Declared schemas of the input tables and loaders that apply them.

Reading with a declared schema keeps jobs stable when a file carries extra
columns and lets the Parquet scan prune to the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A record as landed from a message broker: coordinates, append time, key and payload.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "click_log": MESSAGE_SCHEMA,
    "order_log": MESSAGE_SCHEMA,
    "order_detail_log": MESSAGE_SCHEMA,
    "word_log": MESSAGE_SCHEMA,
    "offset_store": T.StructType([
        T.StructField("app_id", T.StringType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]),
    "user_info": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("birthday", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("user_level", T.StringType()),
        T.StructField("create_time", T.TimestampType()),
    ]),
    "device_lines": T.StructType([
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "device_catalog": T.StructType([
        T.StructField("device_type", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("rated_signal", T.DoubleType()),
        T.StructField("registered_at", T.TimestampType()),
    ]),
    "cell_store": T.StructType([
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "cell_ops": T.StructType([
        T.StructField("op_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("stop_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("max_versions", T.IntegerType()),
    ]),
    "profile_lines": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "customer": T.StructType([
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_acctbal", T.DoubleType()),
        T.StructField("c_mktsegment", T.StringType()),
    ]),
    "nation": T.StructType([
        T.StructField("n_nationkey", T.IntegerType()),
        T.StructField("n_name", T.StringType()),
        T.StructField("n_regionkey", T.IntegerType()),
    ]),
    "region": T.StructType([
        T.StructField("r_regionkey", T.IntegerType()),
        T.StructField("r_name", T.StringType()),
    ]),
}

MESSAGE_LOGS = ("click_log", "order_log", "order_detail_log", "word_log")

# Files per micro-batch when a stream has a backlog: bounds what one batch
# reads (and caches for its outputs) instead of taking the whole backlog at once.
DEFAULT_FILES_PER_BATCH = 1000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema, if it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files.

    The table is the folder ``name.parquet`` with its part files, or every file
    ``name*.parquet`` in ``folder``; files are taken in modification order.  The
    schema is always the declared one.  It is an error if there is nothing to read.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.option("maxFilesPerTrigger", files_per_batch or DEFAULT_FILES_PER_BATCH)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(folder, name))
    pattern = f"{name}*.parquet"
    if not fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, pattern)):
        raise FileNotFoundError(f"no {pattern} in {folder}")
    return reader.option("pathGlobFilter", pattern).parquet(folder)
