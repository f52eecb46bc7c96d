"""Delimited profile lines: ``name,friends,children,address`` with nested fields.

friends are joined by ``_``; children are ``name:age`` items joined by ``_``;
the address is ``street_city``.  Leading spaces are data and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import new_job_dir
from kestrel.sources.tables import read_table

NESTED_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("friends", T.ArrayType(T.StringType())),
    T.StructField("children", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("address", T.StructType([T.StructField("street", T.StringType()),
                                            T.StructField("city", T.StringType())])),
])


def _fields(line: Column, sep: str = ",") -> Column:
    return F.split(line, sep, -1)


def _items(field: Column) -> Column:
    return F.when(field.isNull(), F.lit(None)).when(field == "", F.array().cast("array<string>")).otherwise(
        F.split(field, "_", -1))


def _children(field: Column) -> Column:
    def entry(item: Column) -> Column:
        at = F.instr(item, ":")
        key = F.when(at > 0, F.substring(item, F.lit(1), at - 1)).otherwise(item)
        raw = F.when(at > 0, F.substring(item, at + 1, F.lit(1 << 30)))
        value = F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast("int"))
        return F.struct(key.alias("key"), value.alias("value"))

    entries = F.transform(_items(field), entry)
    keys = F.transform(entries, lambda e: e["key"])
    first_only = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    return F.when(field.isNull(), F.lit(None)).otherwise(F.map_from_entries(first_only))


def _address(field: Column) -> Column:
    at = F.instr(field, "_")
    street = F.when(at > 0, F.substring(field, F.lit(1), at - 1)).otherwise(field)
    city = F.when(at > 0, F.substring(field, at + 1, F.lit(1 << 30)))
    return F.when(field.isNull(), F.lit(None)).otherwise(F.struct(street.alias("street"), city.alias("city")))


def scan_nested(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line into name, friends array, children map and address struct."""
    f = _fields(F.col(line_col))
    parsed = lines.withColumn("_f", f)
    return parsed.select(
        *[c for c in lines.columns if c != line_col],
        F.get("_f", 0).alias("name"),
        _items(F.get("_f", 1)).alias("friends"),
        _children(F.get("_f", 2)).alias("children"),
        _address(F.get("_f", 3)).alias("address"),
    )


def export_nested(rows: DataFrame) -> DataFrame:
    """Render nested rows back to the comma/underscore/colon text form.

    Children are written in ascending key order, a null age as ``key:``.
    """
    kv = F.transform(F.array_sort(F.map_entries("children"), lambda a, b: F.when(a["key"] < b["key"], -1)
                                  .when(a["key"] > b["key"], 1).otherwise(0)),
                     lambda e: F.concat(e["key"], F.lit(":"), F.coalesce(e["value"].cast("string"), F.lit(""))))
    address = F.when(F.col("address").isNull(), F.lit("")).when(
        F.col("address.city").isNull(), F.coalesce(F.col("address.street"), F.lit(""))).otherwise(
        F.concat(F.coalesce(F.col("address.street"), F.lit("")), F.lit("_"), F.col("address.city")))
    line = F.concat_ws(",", F.coalesce(F.col("name"), F.lit("")),
                       F.coalesce(F.array_join("friends", "_"), F.lit("")),
                       F.coalesce(F.array_join(kv, "_"), F.lit("")), address)
    keep = [c for c in rows.columns if c not in ("name", "friends", "children", "address")]
    return rows.select(*keep, line.alias("line"))


def scan_flat(lines: DataFrame, columns: int = 4, line_col: str = "line") -> DataFrame:
    """Split each line on commas (no quoting) into ``f1..fN`` as written; missing fields are null."""
    f = _fields(F.col(line_col))
    parsed = lines.withColumn("_f", f)
    return parsed.select(*[c for c in lines.columns if c != line_col],
                         *[F.get("_f", i).alias(f"f{i + 1}") for i in range(columns)])


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def nested_delimited_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Profile lines parsed into name, friends, children and address columns."""
    return scan_nested(read_table(spark, folder, "profile_lines"))


def nested_delimited_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nested rows as a folder of text lines and return them with their keys."""
    out = export_nested(nested_delimited_scan(spark, folder))
    path = f"{new_job_dir(spark, 'profile_export')}/lines"
    out.select("line").write.mode("overwrite").option("lineSep", "\n").text(path)
    return out.select("source_file", "line_no", "line")


def load_into_table(rows: DataFrame, table: str) -> DataFrame:
    """Replace the content of catalog table ``table`` with ``rows``.

    The rows are written to a fresh folder below the shared work root and the
    table is (re)pointed there, so readers switch from the old content to the
    new in one catalog step and no earlier files are deleted.  A table that
    Spark manages itself is overwritten in place instead.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "MANAGED":
        rows.write.insertInto(table, overwrite=True)
        return spark.table(table)
    path = f"{new_job_dir(spark, 'table_' + table)}/data"
    rows.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def profile_delimited_scan(spark: SparkSession, folder: str, table: str = "profile_flat") -> DataFrame:
    """Load comma-delimited profile lines into a four-column table, replacing its content."""
    return load_into_table(scan_flat(read_table(spark, folder, "profile_lines")), table)
