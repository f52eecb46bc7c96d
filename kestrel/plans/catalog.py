"""Catalog jobs: partitioned tables with pruning, namespaces and table set-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import new_job_dir
from kestrel.sources.tables import read_table

FAMILIES_PROPERTY = "kestrel.families"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pruned_partition_join(spark: SparkSession, folder: str, region: int = 1) -> DataFrame:
    """Customers of the nations in ``region``, read from a table partitioned by nation.

    The customer table is (over)written partitioned by ``c_nationkey``; the join
    with the filtered nation table lets dynamic partition pruning skip every
    other nation's folder at scan time.
    """
    path = f"{new_job_dir(spark, 'customer_by_nation')}/customer"
    read_table(spark, folder, "customer").write.mode("overwrite").partitionBy("c_nationkey").parquet(path)
    customers = spark.read.parquet(path)
    nations = read_table(spark, folder, "nation").where(F.col("n_regionkey") == region)
    joined = customers.join(nations, customers["c_nationkey"] == nations["n_nationkey"])
    return joined.select(F.col("c_custkey").cast("bigint"), "c_name", F.col("c_nationkey").cast("int"), "n_name")


def small_cross_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every (device type, region) pair.

    The product is the purpose here; the planner broadcasts a side that is small enough.
    """
    catalog = read_table(spark, folder, "device_catalog").select("device_type")
    regions = read_table(spark, folder, "region").select("r_regionkey", "r_name")
    return catalog.crossJoin(regions)


def setup_cell_table(spark: SparkSession, cells: DataFrame, namespace: str = "cells",
                     table: str = "profile_cells", retired: str = "profile_cells_old",
                     location: str | None = None) -> DataFrame:
    """Create the namespace and cell table if absent and drop the retired table.

    The column families are the distinct families of ``cells``, recorded as a
    table property; an existing table keeps its own.  Running twice equals
    running once.  Returns one row per family of the table.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")
    full = f"{_quote(namespace)}.{_quote(table)}"
    if not spark.catalog.tableExists(f"{namespace}.{table}"):
        families = sorted(r["family"] for r in cells.select("family").distinct().where("family IS NOT NULL").collect())
        if not families:
            raise ValueError("a cell table needs at least one column family")
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full} (row_key STRING, family STRING, qualifier STRING, "
            f"version BIGINT, value STRING) USING parquet PARTITIONED BY (family){where} "
            f"TBLPROPERTIES ('{FAMILIES_PROPERTY}' = '{','.join(families)}')")
    spark.sql(f"DROP TABLE IF EXISTS {_quote(namespace)}.{_quote(retired)}")
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
    families = [f for f in props.get(FAMILIES_PROPERTY, "").split(",") if f]
    return spark.createDataFrame([(namespace, table, f) for f in families],
                                 "namespace string, table_name string, family string")


def cell_table_setup(spark: SparkSession, folder: str, namespace: str = "cells", table: str = "profile_cells",
                     retired: str = "profile_cells_old") -> DataFrame:
    """Namespace and cell table created if absent, retired table dropped; the table's families."""
    location = f"{new_job_dir(spark, 'cell_table')}/{table}"
    return setup_cell_table(spark, read_table(spark, folder, "cell_store"), namespace, table, retired, location)
