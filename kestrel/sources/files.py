"""File sources with declared schemas: JSON, delimited text, plain lines, and their streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines; with a schema, fields that do not parse become null instead of failing."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("mode", "PERMISSIVE").json(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """Delimited text typed on read: no quoting, and a field that does not fit its type is null."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", "\u0000")
            .option("mode", "PERMISSIVE").csv(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``); globs and compressed files are accepted."""
    return spark.read.option("lineSep", "\n").text(path)


def read_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the text files arriving in ``folder``, as a stream (column ``value``).

    A replayable stand-in for a socket line source: the same ``value`` column,
    but files can be read again after a restart.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder)


def read_delimited_stream(spark: SparkSession, folder: str, schema: T.StructType | str, sep: str = ",",
                          files_per_batch: int | None = None) -> DataFrame:
    """Delimited files arriving in ``folder`` as a typed stream."""
    reader = spark.readStream.schema(schema).option("sep", sep).option("quote", "\u0000")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder)
