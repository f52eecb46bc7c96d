"""Small hand-built inputs with known answers, including awkward rows."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kestrel.plans.adclicks import blacklist_from_counts, daily_counts, valid_clicks
from kestrel.plans.orders import quantity_int_mean
from kestrel.sources.tables import MESSAGE_SCHEMA
from kestrel.streaming import orders as sorders

from conftest import rows

BASE_MS = 1772409600000  # 2026-03-02 00:00:00 UTC


def _click_log(spark, clicks):
    data = [("ad_click", 0, i, dt.datetime(2026, 3, 2), None, v) for i, v in enumerate(clicks)]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def test_threshold_is_inclusive_and_never_sums_days(spark):
    # Click payloads made up for the test.
    values = ([f"{BASE_MS + i} a c 1 7" for i in range(29)]
              + [f"{BASE_MS + i} a c 2 7" for i in range(30)]
              + [f"{BASE_MS + i} a c 3 7" for i in range(15)]
              + [f"{BASE_MS + 86_400_000 + i} a c 3 7" for i in range(15)])
    listed = blacklist_from_counts(daily_counts(valid_clicks(_click_log(spark, values))), 30)
    assert rows(listed) == [(2, dt.date(2026, 3, 2))]


def test_replayed_rows_count_once(spark):
    log = _click_log(spark, [f"{BASE_MS} a c 1 7", f"{BASE_MS} a c 1 7"])
    copies = log.unionByName(log.limit(1))
    assert valid_clicks(copies).count() == 2


def test_integer_mean_truncates_toward_zero(spark):
    details = spark.createDataFrame([("s", "-10"), ("s", "-10"), ("s", "-5"), ("t", "two"), ("t", "3"), ("u", None)],
                                    "sku_id string, sku_num string")
    assert rows(quantity_int_mean(details)) == [("s", -8), ("t", 3)]


def _write_log(folder, name, topic, records):
    schema = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                        ("kafka_ts", pa.timestamp("us", tz="UTC")), ("key", pa.string()), ("value", pa.string())])
    cols = list(zip(*[(topic, 0, i, ts, None, v) for i, (ts, v) in enumerate(records)]))
    pq.write_table(pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(cols, schema)], schema=schema),
                   os.path.join(folder, f"{name}.parquet"))


def test_detail_join_window_is_inclusive_at_300_seconds(spark):
    folder = tempfile.mkdtemp(prefix="kestrel-join-")
    # Order, detail and user rows made up for the test.
    t0 = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)
    order = '{"id": "500", "user_id": "1000001", "order_status": "1001", "create_time": "2026-03-02 12:00:00"}'
    _write_log(folder, "order_log", "order_info", [(t0, order)])
    details = [(t0 + dt.timedelta(seconds=s), f'{{"id": "d{s}", "order_id": "500", "sku_id": "1"}}')
               for s in (-301, -300, 0, 300, 301)]
    _write_log(folder, "order_detail_log", "order_lines", sorted(details))
    users = pa.table({"id": pa.array([1000001], pa.int64()), "name": ["n"], "birthday": ["2000-03-16"],
                      "gender": ["F"], "user_level": ["1"],
                      "create_time": pa.array([t0], pa.timestamp("us", tz="UTC"))})
    pq.write_table(users, os.path.join(folder, "user_info.parquet"))
    got = sorders.order_detail_stream_join(spark, folder, work=tempfile.mkdtemp(prefix="kestrel-work-"))
    assert sorted(r["order_detail_id"] for r in got.collect()) == ["d-300", "d0", "d300"]
    one = got.where(F.col("order_detail_id") == "d0").collect()[0]
    assert (one["user_age"], one["sku_price"], one["dt"]) == (26, 0.0, "2026-03-02")


def test_published_clicks_parse_back_to_the_same_clicks(spark, sf):
    from kestrel.plans.adclicks import encode_clicks, load_clicks

    clicks = load_clicks(spark, sf)
    records = encode_clicks(clicks).select(
        "topic", F.col("source_partition").alias("kafka_partition"), F.col("source_offset").alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("kafka_ts"), "key", "value")
    again = valid_clicks(records)
    assert rows(again.drop("ms")) == rows(clicks.drop("ms"))


def test_partition_profile_equals_the_layout(spark, sf):
    from kestrel.operators.layout import hash_partition, rows_per_hash_partition, rows_per_partition
    from kestrel.plans.adclicks import load_clicks

    clicks = load_clicks(spark, sf, ["user_id"])
    assert rows(rows_per_hash_partition(clicks, 7, "user_id")) == rows(rows_per_partition(hash_partition(clicks, 7, "user_id")))
