import os
import tempfile

from pyspark.sql import functions as F

from kestrel.operators.layout import hash_partition, rows_per_partition
from kestrel.sources.files import read_delimited, read_json, read_lines


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_delimited_with_wrong_delimiter_gives_nulls(spark):
    d = tempfile.mkdtemp(prefix="kestrel-csv-")
    _write(os.path.join(d, "a.txt"), "1 ss\n2 bb\n3,cc\n")
    got = read_delimited(spark, d, "id INT, name STRING", sep=",").orderBy("name").collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (3, "cc")]


def test_json_with_declared_schema(spark):
    d = tempfile.mkdtemp(prefix="kestrel-json-")
    _write(os.path.join(d, "e.json"), '{"name": "a", "salary": 3000}\n{"name": "b", "salary": "x"}\n')
    got = read_json(spark, d, "name STRING, salary BIGINT").orderBy("name").collect()
    assert [tuple(r) for r in got] == [("a", 3000), ("b", None)]


def test_lines_and_partition_profile(spark):
    d = tempfile.mkdtemp(prefix="kestrel-lines-")
    _write(os.path.join(d, "w.txt"), "north wind\nlow tide, calm sea\n")
    lines = read_lines(spark, d)
    assert lines.count() == 2
    df = spark.range(100).withColumn("k", F.col("id") % 3)
    prof = rows_per_partition(hash_partition(df, 8, "k")).collect()
    assert sum(r["rows"] for r in prof) == 100 and len(prof) <= 3


def test_delimited_stream_with_declared_schema(spark):
    from kestrel.sources.files import read_delimited_stream
    from kestrel.streaming.runner import drain

    d = tempfile.mkdtemp(prefix="kestrel-csvs-")
    _write(os.path.join(d, "p1.csv"), "ann,31\nbob,x\n")
    _write(os.path.join(d, "p2.csv"), "cy,7\n")
    got = []
    stream = read_delimited_stream(spark, d, "name STRING, age INT", files_per_batch=1)
    drain(stream, os.path.join(tempfile.mkdtemp(prefix="kestrel-ck-"), "ck"), lambda b, i: got.extend(b.collect()))
    assert sorted(tuple(r) for r in got) == [("ann", 31), ("bob", None), ("cy", 7)]


def test_partition_by_id_places_rows(spark):
    from kestrel.operators.layout import partition_by_id

    df = spark.range(20).withColumn("p", (F.col("id") % 4).cast("int"))
    placed = partition_by_id(df, 4, F.col("p")).select("p", F.spark_partition_id().alias("part")).collect()
    assert all(r["p"] == r["part"] for r in placed)
