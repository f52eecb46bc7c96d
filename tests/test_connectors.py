import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kestrel.plans import catalog, udx, words
from kestrel.plans.adclicks import load_clicks
from kestrel.sources.message_folder import publish_log, read_message_stream
from kestrel.sources.messages import distinct_records
from kestrel.sources.tables import read_table
from kestrel.streaming.runner import drain

from oracle import spark_rows

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
KEYS = ["kafka_offset", "kafka_partition", "topic"]


def test_message_folder_is_read_by_address(spark, sf):
    root = f"file://{tempfile.mkdtemp(prefix='kestrel-log-')}/log"
    rows = distinct_records(read_table(spark, sf, "word_log"))
    publish_log(rows, root)
    got = []
    drain(read_message_stream(spark, root, 300), tempfile.mkdtemp(prefix="kestrel-ck-"), lambda b, i: got.extend(spark_rows(b)))
    assert sorted(got, key=repr) == spark_rows(rows)


def test_failing_command_fails_the_job(spark, sf):
    with pytest.raises(Exception):
        udx.pipe_partitions(spark, sf, command="false", buckets=2).collect()


def test_text_export_round_trip(spark, sf):
    path = os.path.join(tempfile.mkdtemp(prefix="kestrel-text-"), "lines")
    records = words.load_word_records(spark, sf)
    back = words.export_text(records, path, files=3)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert 1 <= len(files) <= 3
    want = sorted(r[0] for r in records.where("value IS NOT NULL").select("value").collect())
    assert sorted(r[0] for r in back.collect()) == want


def test_pipe_sends_every_line(spark, sf):
    out = udx.pipe_partitions(spark, sf, command="cat", buckets=3)
    want = sorted(r[0] for r in words.load_word_records(spark, sf).where("value IS NOT NULL").select("value").collect())
    assert sorted(r[0] for r in out.collect()) == want


def test_sample_size_within_bounds(spark, sf):
    log = read_table(spark, sf, "click_log")
    n, f = log.count(), 0.1
    got = log.sample(False, f, 3).count()
    assert abs(got - n * f) <= 4 * (n * f * (1 - f)) ** 0.5 + 1
    assert log.sample(False, f, 3).count() == got


def test_cell_table_setup_is_idempotent(spark, sf):
    first = catalog.cell_table_setup(spark, sf, namespace="t_cells", table="t_profile", retired="t_old")
    spark.sql("CREATE TABLE IF NOT EXISTS t_cells.t_old (x INT) USING parquet")
    second = catalog.cell_table_setup(spark, sf, namespace="t_cells", table="t_profile", retired="t_old")
    assert sorted(first.collect()) == sorted(second.collect())
    assert sorted(r["family"] for r in second.collect()) == ["prof", "stat"]
    assert not spark.catalog.tableExists("t_cells.t_old")


def test_colocated_buckets_match_spark_bucketing(spark, sf):
    from kestrel.plans.adclicks import clicks_colocated_by_user

    out = clicks_colocated_by_user(spark, sf, n=16)
    per_user = out.groupBy("user_id").agg(F.countDistinct("bucket").alias("b"))
    assert per_user.where("b > 1").count() == 0
    assert out.count() == load_clicks(spark, sf).count()
    # A join on the bucketing key reads the buckets without shuffling the stored side.
    plan = out.groupBy("user_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
