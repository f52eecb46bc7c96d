import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from kestrel.operators.buckets import aggregate_with_zero, fold_by_key
from kestrel.operators.ordering import number_rows, zip_by_order
from kestrel.operators.ranges import range_join
from kestrel.operators.udaf import average_by
from kestrel.plans.adclicks import key_skew
from kestrel.plans.users import categories, value_counts

from conftest import rows


def test_fold_by_key_zero_per_bucket(spark):
    # The zero 10 enters once per key and bucket: key x stands in two buckets, y and z in one.
    df = spark.createDataFrame([(0, "x", 5), (0, "x", 9), (0, "y", 8), (1, "x", 6), (1, "z", 7), (1, "z", 1)],
                               "bucket int, k string, v int")
    assert rows(fold_by_key(df, "k", "v", "bucket", 10)) == [("x", 40), ("y", 18), ("z", 18)]
    assert rows(fold_by_key(df, "k", "v", "bucket", 0)) == [("x", 20), ("y", 8), ("z", 8)]


def test_aggregate_zero_enters_buckets_plus_one(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v int")
    assert aggregate_with_zero(df, "v", buckets=2, zero=10).collect()[0][0] == 40
    empty = spark.createDataFrame([], "v int")
    assert aggregate_with_zero(empty, "v", buckets=3, zero=10).collect()[0][0] == 40


def test_subtract_keeps_repeats(spark):
    left = spark.createDataFrame([(1,), (1,), (4,), (4,), (None,)], "user_id bigint")
    right = spark.createDataFrame([(4,), (None,)], "user_id bigint")
    got = left.join(right, left["user_id"].eqNullSafe(right["user_id"]), "left_anti")
    assert rows(got) == [(1,), (1,)]


def test_number_rows_matches_python_sort(spark):
    data = [(i, (i * 7919) % 13 if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(data, "id int, amount int").repartition(7)
    got = number_rows(df, F.col("amount").desc_nulls_last(), F.col("id").asc()).select("pos", "id").collect()
    expect = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert sorted((r["pos"], r["id"]) for r in got) == [(i + 1, r[0]) for i, r in enumerate(expect)]


def test_zip_pairs_by_position_and_rejects_unequal(spark):
    a = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x int")
    b = spark.createDataFrame([(4,), (5,), (6,), (7,)], "y int")
    z = zip_by_order(a, [F.col("x")], b, [F.col("y")])
    assert rows(z.select("x", "y")) == [(1, 4), (2, 5), (3, 6), (4, 7)]
    c = spark.createDataFrame([(1,)], "y int")
    try:
        zip_by_order(a, [F.col("x")], c, [F.col("y")]).collect()
    except ValueError:
        pass
    else:
        raise AssertionError("unequal lengths must fail")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.text(alphabet="0123ab", min_size=0, max_size=3), min_size=0, max_size=30),
       spans=st.lists(st.tuples(st.text(alphabet="0123ab", max_size=3),
                                st.one_of(st.none(), st.text(alphabet="0123ab", max_size=3))), max_size=6))
def test_range_join_matches_brute_force(spark, keys, spans):
    points = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "pid int, k string")
    ranges = spark.createDataFrame([(j, s, e) for j, (s, e) in enumerate(spans)], "rid int, s string, e string")
    got = rows(range_join(points, "k", ranges, "s", "e").select("pid", "rid"))

    def utf8(x):
        return x.encode("utf-8")

    want = sorted(((i, j) for i, k in enumerate(keys) for j, (s, e) in enumerate(spans)
                   if utf8(s) <= utf8(k) and (e is None or utf8(k) < utf8(e))), key=repr)
    assert got == want


def test_range_join_over_many_keys(spark):
    points = spark.range(20_000).select(F.format_string("%05d", "id").alias("k"))
    spans = [("00000", None), ("00017", "00018"), ("04090", "12301"), ("19999", "30000"), ("5", "4"), ("00255", "08193")]
    ranges = spark.createDataFrame([(j, s, e) for j, (s, e) in enumerate(spans)], "rid int, s string, e string")
    found = range_join(points, "k", ranges, "s", "e").groupBy("rid").agg(F.count("k"), F.count_distinct("k"), F.min("k"), F.max("k"))
    assert rows(found) == [(0, 20000, 20000, "00000", "19999"), (1, 1, 1, "00017", "00017"), (2, 8211, 8211, "04090", "12300"),
                           (3, 1, 1, "19999", "19999"), (5, 7938, 7938, "00255", "08192")]


def _store(spark, data):
    return spark.createDataFrame(data, "row_key string, family string, qualifier string, version bigint, value string")


def test_average_is_mergeable_and_nan_without_values(spark):
    df = spark.createDataFrame([("a", 12.5), ("a", 20.0), ("a", 7.5), ("a", 2.0), ("b", None), (None, 1.0)],
                               "k string, x double").repartition(3)
    got = {r["k"]: (r["rows"], r["avg"]) for r in average_by(spark, df, ["k"], "x").collect()}
    assert got["a"] == (4, 10.5) and got[None] == (1, 1.0)
    assert got["b"][0] == 1 and math.isnan(got["b"][1])


def test_value_counts_and_categories(spark):
    df = spark.createDataFrame([("M", " 1"), ("F", "1"), ("", None), (None, "1"), ("M", "1")], "gender string, lvl string")
    assert rows(value_counts(df, ["gender"])) == [("gender", "", 1), ("gender", "F", 1), ("gender", "M", 2),
                                                  ("gender", None, 1)]
    cats = {r["column_name"]: (r["values"], r["nulls"]) for r in categories(df, ["gender", "lvl"]).collect()}
    assert cats == {"gender": (["", "F", "M"], 1), "lvl": ([" 1", "1"], 1)}


def test_key_skew_is_exact_when_sample_is_whole(spark):
    data = [(1,)] * 50 + [(2,)] * 30 + [(i,) for i in range(100, 120)]
    clicks = spark.createDataFrame(data, "user_id bigint")
    got = {r["user_id"]: r["est_share"] for r in key_skew(clicks, fraction=0.01, share=0.05).collect()}
    assert got == {1: 0.5, 2: 0.3}


def test_click_partition_profile_matches_hash_of_user(spark, sf):
    from kestrel.plans.adclicks import click_partition_profile, load_clicks

    got = rows(click_partition_profile(spark, sf, n=16))
    want = rows(load_clicks(spark, sf, ["user_id"]).groupBy(F.pmod(F.hash("user_id"), F.lit(16)).alias("p")).count())
    assert got == want


def test_colocated_layout_splits_a_hot_bucket(spark, sf):
    from kestrel.plans.adclicks import clicks_colocated_by_user, load_clicks

    out = clicks_colocated_by_user(spark, sf, n=8, rows_per_file=500)
    assert out.count() == load_clicks(spark, sf).count()
    assert out.groupBy("user_id").agg(F.countDistinct("bucket").alias("b")).where("b > 1").count() == 0
    files = out.select(F.input_file_name().alias("f"), "bucket").distinct()
    per_bucket = {r["bucket"]: r["count"] for r in files.groupBy("bucket").count().collect()}
    rows_per_bucket = {r["bucket"]: r["count"] for r in out.groupBy("bucket").count().collect()}
    for b, n_rows in rows_per_bucket.items():
        assert per_bucket[b] >= -(-n_rows // 500)


def test_key_skew_estimate_from_a_sample(spark):
    # A made-up click column: user 7 holds a third of 300,000 clicks, the rest spread over 20,000 users.
    clicks = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 20_000 + 100).cast("bigint").alias("user_id"))
    got = {r["user_id"]: r["est_share"] for r in key_skew(clicks, fraction=0.01, share=0.01, seed=5).collect()}
    assert set(got) == {7}
    assert abs(got[7] - 1 / 3) <= 0.2 / 3
