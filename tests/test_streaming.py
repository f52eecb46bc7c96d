"""Streaming jobs replayed over split files must give the batch answers."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kestrel.operators.offset_ranges import RANGES_SCHEMA
from kestrel.plans import adclicks, orders, words
from kestrel.sources.messages import distinct_records
from kestrel.sources.tables import read_table
from kestrel.streaming import clicks as sclicks
from kestrel.streaming import connector
from kestrel.streaming import logs as slogs
from kestrel.streaming import orders as sorders
from kestrel.streaming import visits
from kestrel.streaming.ledger import BatchLedger

from oracle import spark_rows


def split_table(src, name, dst, parts, order_col="kafka_ts", first=0, last=None):
    """Write ``name`` as ``parts`` files ordered by ``order_col``; keep files first..last."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, [(order_col, "ascending")]))
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(parts)[first:last]:
        path = os.path.join(dst, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="kestrel-stream-")


def fresh():
    return tempfile.mkdtemp(prefix="kestrel-work-")


def test_click_ingest_batches_and_restart(spark, sf, folder):
    split_table(sf, "click_log", folder, 3, last=2)
    work = fresh()
    sclicks.click_log_ingest(spark, folder, work=work, files_per_batch=1)
    split_table(sf, "click_log", folder, 3, first=2)
    got = sclicks.click_log_ingest(spark, folder, work=work, files_per_batch=1)
    want = adclicks.valid_clicks(read_table(spark, sf, "click_log")).drop("ms")
    assert got.count() == want.count()
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_blacklist_loop_equals_batch_blacklist(spark, sf, folder):
    split_table(sf, "click_log", folder, 3)
    work = fresh()
    got = sclicks.ad_click_blacklist_stream(
        spark, folder, threshold=3, work=work, files_per_batch=1)
    clicks = adclicks.load_clicks(spark, sf)
    counts = adclicks.daily_counts(clicks)
    listed = adclicks.blacklist_from_counts(counts, 3)
    assert spark_rows(got) == spark_rows(listed.select("user_id"))
    stored = sclicks.stored_daily_counts(spark, work)
    ends = read_table(spark, sf, "click_log").groupBy("topic", "kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("until_offset"))
    assert spark_rows(sclicks.stored_offsets(spark, work)) == spark_rows(ends)
    free = counts.join(listed, "user_id", "left_anti")
    assert spark_rows(stored.join(listed, "user_id", "left_anti").select(*free.columns)) == spark_rows(free)


def test_word_counts_stream_equals_batch(spark, sf, folder):
    split_table(sf, "word_log", folder, 3)
    got = slogs.stream_word_count(spark, folder, work=fresh(), files_per_batch=1)
    assert spark_rows(got) == spark_rows(words.word_count(spark, sf))


def test_exactly_once_word_counts_survive_failure(spark, sf, folder):
    split_table(sf, "word_log", folder, 3)
    os.symlink(os.path.join(sf, "offset_store.parquet"), os.path.join(folder, "offset_store.parquet"))
    clean = slogs.exactly_once_word_counts(spark, folder, work=fresh(), files_per_batch=1)
    work = fresh()
    with pytest.raises(Exception):
        slogs.exactly_once_word_counts(spark, folder, work=work, files_per_batch=1, fail_batch=1)
    again = slogs.exactly_once_word_counts(spark, folder, work=work, files_per_batch=1)
    assert spark_rows(again) == spark_rows(clean)
    offsets = slogs.committed_word_offsets(spark, work)
    start = read_table(spark, sf, "offset_store").where("app_id = 'word-totals' AND group_id = 'wc-group'").groupBy(
        "topic", "kafka_partition").agg(F.max("until_offset").alias("start"))
    read = read_table(spark, sf, "word_log").join(start, ["topic", "kafka_partition"], "left").where(
        F.col("kafka_offset") >= F.coalesce("start", F.lit(0)))
    want = read.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("until_offset"))
    assert spark_rows(offsets) == spark_rows(want)
    expected_words = words.count_words(distinct_records(read))
    assert spark_rows(again) == spark_rows(expected_words)


def test_ledger_skips_committed_batch(spark):
    ledger = BatchLedger(spark, fresh())
    one = spark.createDataFrame([(1,)], "x int")
    ledger.stage("t", one, 0)
    assert ledger.read("t", one.schema).count() == 0
    ledger.commit(0)
    assert ledger.is_committed(0) and ledger.read("t", one.schema).count() == 1
    ledger.stage("t", one, 1)
    assert ledger.read("t", one.schema).count() == 1


def test_order_upsert_equals_batch_latest(spark, sf, folder):
    split_table(sf, "order_log", folder, 3)
    got = sorders.order_upsert_latest(spark, folder, work=fresh(), files_per_batch=1)
    assert spark_rows(got) == spark_rows(orders.latest_orders(spark, sf))


def test_raw_landing_keeps_each_record_once(spark, sf, folder):
    for name in ["click_log", "order_log", "order_detail_log", "word_log"]:
        split_table(sf, name, folder, 2)
    got = slogs.raw_log_landing(spark, folder, work=fresh(), files_per_batch=1)
    want = None
    for name in ["click_log", "order_log", "order_detail_log", "word_log"]:
        part = distinct_records(read_table(spark, sf, name))
        want = part if want is None else want.unionByName(part)
    assert spark_rows(got) == spark_rows(want)


def test_order_detail_stream_join_matches_interval_join(spark, sf):
    got = sorders.order_detail_stream_join(spark, sf, work=fresh())
    o = orders.valid_orders(read_table(spark, sf, "order_log"))
    d = orders.valid_details(read_table(spark, sf, "order_detail_log"))
    pairs = o.alias("o").join(d.alias("d"), (F.col("o.id") == F.col("d.order_id"))
                              & (F.abs(F.unix_micros("o.kafka_ts") - F.unix_micros("d.kafka_ts")) <= 300_000_000))
    want = pairs.select("d.detail_id", "o.kafka_partition", "o.kafka_offset")
    assert spark_rows(got.select("order_detail_id", "order_partition", "order_offset")) == spark_rows(want)


def test_click_attribution_stream_equals_batch(spark, sf):
    got = sorders.click_order_attribution(spark, sf, work=fresh())
    assert spark_rows(got) == spark_rows(adclicks.click_order_attribution_batch(spark, sf))


def test_custom_connector_reads_every_record_once(spark, sf):
    got = connector.custom_stream_source(spark, sf, work=fresh())
    assert spark_rows(got) == spark_rows(distinct_records(read_table(spark, sf, "click_log")))


def test_running_totals_update_mode_equals_complete(spark, sf, folder):
    split_table(sf, "click_log", folder, 3)
    upd = sclicks.ad_running_click_totals(spark, folder, work=fresh(), files_per_batch=1, output_mode="update")
    full = sclicks.ad_running_click_totals(spark, folder, work=fresh(), files_per_batch=1)
    assert spark_rows(upd) == spark_rows(full)


def test_exactly_once_word_counts_after_losing_checkpoint(spark, sf, folder):
    os.symlink(os.path.join(sf, "offset_store.parquet"), os.path.join(folder, "offset_store.parquet"))
    split_table(sf, "word_log", folder, 3, last=2)
    work = fresh()
    slogs.exactly_once_word_counts(spark, folder, work=work, files_per_batch=1)
    split_table(sf, "word_log", folder, 3, first=2)
    # A new, empty checkpoint: the stream re-reads every file from the start.
    again = slogs.exactly_once_word_counts(spark, folder, work=work, files_per_batch=1,
                                           checkpoint=os.path.join(fresh(), "ck"))
    clean = slogs.exactly_once_word_counts(spark, folder, work=fresh(), files_per_batch=1)
    assert spark_rows(again) == spark_rows(clean)


def test_compaction_keeps_totals_and_later_batches(spark, sf, folder):
    os.symlink(os.path.join(sf, "offset_store.parquet"), os.path.join(folder, "offset_store.parquet"))
    split_table(sf, "word_log", folder, 3, last=2)
    work = fresh()
    before = slogs.exactly_once_word_counts(spark, folder, work=work, files_per_batch=1)
    want = spark_rows(before)
    slogs.compact_word_totals(spark, work)
    ledger = BatchLedger(spark, os.path.join(work, "tables"))
    merged = ledger.read("totals", slogs.WORDS_SCHEMA).groupBy("word").agg(F.sum("occurrences").alias("occurrences"))
    assert spark_rows(merged) == want
    split_table(sf, "word_log", folder, 3, first=2)
    after = slogs.exactly_once_word_counts(spark, folder, work=work, files_per_batch=1)
    clean = slogs.exactly_once_word_counts(spark, folder, work=fresh(), files_per_batch=1)
    assert spark_rows(after) == spark_rows(clean)


def test_compacted_upserts_and_counts_read_the_same(spark, sf, folder):
    split_table(sf, "order_log", folder, 2)
    work = fresh()
    before = spark_rows(sorders.order_upsert_latest(spark, folder, work=work, files_per_batch=1))
    sorders.compact_latest_orders(spark, work)
    assert spark_rows(sorders.order_upsert_latest(spark, folder, work=work, files_per_batch=1)) == before
    split_table(sf, "click_log", folder, 2)
    work = fresh()
    sclicks.ad_click_blacklist_stream(spark, folder, threshold=3, work=work, files_per_batch=1)
    counts = spark_rows(sclicks.stored_daily_counts(spark, work))
    sclicks.compact_daily_counts(spark, work)
    assert spark_rows(sclicks.stored_daily_counts(spark, work)) == counts


def _device_batches(folder, batches, base=1772409600):
    """One parquet file of sensor lines per batch; times are seconds after ``base``."""
    import datetime as dt
    import pyarrow as pa

    for i, rows in enumerate(batches):
        lines = [f"dev-{kind} {kind} {signal} {base + s}" for kind, s, signal in rows]
        arrived = [dt.datetime(2026, 3, 2, 0, 0, i, tzinfo=dt.timezone.utc)] * len(lines)
        table = pa.table({"arrived_at": pa.array(arrived, pa.timestamp("us", tz="UTC")), "line": lines})
        path = os.path.join(folder, f"device_lines-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.mark.parametrize("job, tables", [
    (sclicks.click_log_ingest, ["click_log"]),
    (slogs.raw_log_landing, ["click_log", "order_log", "order_detail_log", "word_log"]),
    (slogs.stream_word_count, ["word_log"]),
    (sorders.order_detail_stream_join, ["order_log", "order_detail_log", "user_info"]),
    (sorders.click_order_attribution, ["click_log", "order_log"]),
    (sorders.ad_conversion_hourly, ["click_log", "order_log"]),
    (visits.user_visits, ["click_log", "order_log"]),
])
def test_files_in_any_order_lose_nothing(spark, sf, job, tables):
    """One file per log partition, so each batch reaches back to the first record; the table is a folder of parts."""
    folder = tempfile.mkdtemp(prefix="kestrel-disorder-")
    for name in tables:
        if name == "user_info":
            os.symlink(os.path.join(sf, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
            continue
        os.mkdir(parts := os.path.join(folder, f"{name}.parquet"))
        split_table(sf, name, parts, 3, order_col="kafka_partition")
    whole = spark_rows(job(spark, sf, work=fresh()))
    assert whole and spark_rows(job(spark, folder, work=fresh(), files_per_batch=1)) == whole


def test_word_counts_restart_with_the_newest_file_first(spark, sf, folder):
    os.symlink(os.path.join(sf, "offset_store.parquet"), os.path.join(folder, "offset_store.parquet"))
    split_table(sf, "word_log", folder, 4)
    for i in range(4):  # the newest offsets come first
        os.utime(os.path.join(folder, f"word_log-{i:03d}.parquet"), (1_000_000 - i, 1_000_000 - i))
    clean = spark_rows(slogs.exactly_once_word_counts(spark, sf, work=fresh()))
    work = fresh()
    with pytest.raises(Exception):
        slogs.exactly_once_word_counts(spark, folder, work=work, files_per_batch=1, fail_batch=1)
    assert spark_rows(slogs.exactly_once_word_counts(spark, folder, work=work, files_per_batch=1)) == clean
    moved = slogs.exactly_once_word_counts(spark, folder, work=work, files_per_batch=1, checkpoint=os.path.join(fresh(), "ck"))
    assert spark_rows(moved) == clean
    ranges = BatchLedger(spark, os.path.join(work, "tables")).latest("ranges", RANGES_SCHEMA)
    assert ranges.count() < read_table(spark, sf, "word_log").count() / 10


def test_join_state_follows_the_watermark(spark, sf, folder):
    os.symlink(os.path.join(sf, "user_info.parquet"), os.path.join(folder, "user_info.parquet"))
    for name in ["order_log", "order_detail_log"]:
        split_table(sf, name, folder, 4)
    work = fresh()
    got = sorders.order_detail_stream_join(spark, folder, work=work, files_per_batch=2)
    assert spark_rows(got) == spark_rows(sorders.order_detail_stream_join(spark, sf, work=fresh()))
    ledger = BatchLedger(spark, os.path.join(work, "tables"))
    ends = [read_table(spark, sf, n).agg(F.max("kafka_ts")).first()[0] for n in ["order_log", "order_detail_log"]]
    kept = ledger.latest("orders_state", sorders.ORDERS.schema)
    assert kept.where(F.col("o_ts") < F.lit(min(ends)) - F.expr("INTERVAL 300 SECONDS")).count() == 0
    assert kept.count() < orders.valid_orders(read_table(spark, sf, "order_log")).count() / 10


def test_conversions_survive_compaction(spark, sf, folder):
    for name in ["click_log", "order_log"]:
        split_table(sf, name, folder, 2)
    work = fresh()
    before = spark_rows(sorders.ad_conversion_hourly(spark, folder, work=work, files_per_batch=1))
    sorders.compact_conversions(spark, work)
    assert spark_rows(sorders.ad_conversion_hourly(spark, folder, work=work, files_per_batch=1)) == before


def test_same_batch_pairs(spark, sf):
    """All files in one batch: every order record pairs with every detail of its order."""
    got = sorders.stream_batch_join(spark, sf, work=fresh())
    o = orders.valid_orders(read_table(spark, sf, "order_log")).select(F.col("id").alias("order_id"), "order_status")
    d = orders.valid_details(read_table(spark, sf, "order_detail_log")).select("order_id", "detail_id", "sku_id")
    assert spark_rows(got) == spark_rows(o.join(d, "order_id").select("order_id", "order_status", "detail_id", "sku_id"))


def test_compacted_visits_stay_the_same(spark, sf, folder):
    for name in ["click_log", "order_log"]:
        split_table(sf, name, folder, 2)
    work = fresh()
    before = spark_rows(visits.user_visits(spark, folder, work=work, files_per_batch=1))
    visits.compact_visits(spark, work)
    assert before and spark_rows(visits.user_visits(spark, folder, work=work, files_per_batch=1)) == before
