"""Helpers comparing Spark results with DuckDB over the same Parquet tables."""

import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def spark_rows(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return normalized(df.select(*cols).collect())


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    cols = con.execute(f"DESCRIBE ({sql})").fetchall()
    sel = ", ".join(f'epoch_us("{c[0]}")' if c[1].startswith("TIMESTAMP") else f'"{c[0]}"' for c in cols)
    return normalized(con.execute(f"SELECT {sel} FROM ({sql})").fetchall())
