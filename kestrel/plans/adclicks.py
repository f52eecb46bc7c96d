"""Ad-click jobs: parsing, daily counts, blacklisting and click analytics.

Clicks come from the ``click_log`` message table.  A payload is
``ms area city user_id ad_id``; replayed copies of a record count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import parse_utc, utc_date_text
from kestrel.functions.records import CLICK_COLUMNS, parse_clicks, rows_where
from kestrel.operators.layout import rows_per_hash_partition
from kestrel.plans.orders import latest_per_order, valid_orders
from kestrel.session import new_job_dir
from kestrel.sources.messages import distinct_records
from kestrel.sources.sinks import write_parquet
from kestrel.sources.tables import read_table

DEFAULT_THRESHOLD = 30


def valid_clicks(click_log: DataFrame, columns: list[str] | None = None, replays: bool = False) -> DataFrame:
    """One row per valid click record, typed, with ``columns`` (default: all click columns).

    Payloads are parsed before replays are collapsed: the split is computed
    once per row, bad rows never reach the shuffle, and the typed fields are
    narrower to shuffle than the raw text.  Replays are identical rows, so
    they stay identical after parsing; the record key rides along in the
    de-duplication and only ``columns`` are shuffled besides it.  With
    ``replays=True`` copies are kept, for callers that de-duplicate anyway
    (a set of users, say) and need no extra shuffle.
    """
    columns = list(columns or [*CLICK_COLUMNS, "ms"])
    key = ["topic", "kafka_partition", "kafka_offset"]
    raw = click_log.select(*key, "kafka_ts", "value")
    if replays:
        return rows_where(parse_clicks(raw), columns)
    typed = rows_where(parse_clicks(raw), list(dict.fromkeys(key + columns)))
    return typed.distinct().select(*columns)


def rejected_clicks(click_log: DataFrame) -> DataFrame:
    """Click records whose payload does not parse, with coordinates and raw text."""
    bad = rows_where(parse_clicks(click_log), ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "value"],
                     keep=False)
    return bad.distinct()


def load_clicks(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return valid_clicks(read_table(spark, folder, "click_log"), columns)


def daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC day of the click, user, ad).

    Partial aggregation runs before the shuffle, so a user holding a large
    share of clicks adds at most one row per (day, ad) per task.
    """
    return clicks.groupBy("day", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def blacklist_from_counts(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users with some (day, ad) count at or above ``threshold``, with the first such day."""
    return (counts.where(F.col("clicks") >= threshold)
            .groupBy("user_id").agg(F.min("day").alias("first_day")))


def remove_blocked(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users not on ``blacklist``, on every day.

    An anti join; adaptive execution broadcasts the list when it is small and
    otherwise splits skewed click partitions of a sort-merge join.
    """
    return clicks.join(blacklist.select("user_id"), "user_id", "left_anti")


def encode_clicks(clicks: DataFrame, topic: str = "ad_click_clean") -> DataFrame:
    """Keyless message records whose value is the space-joined click."""
    value = F.concat_ws(" ", F.col("ms").cast("string"), "area", "city",
                        F.col("user_id").cast("string"), F.col("ad_id").cast("string"))
    return clicks.select(
        F.col("kafka_partition").alias("source_partition"),
        F.col("kafka_offset").alias("source_offset"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        value.alias("value"),
    )


def ads_per_user(clicks: DataFrame) -> DataFrame:
    """Sorted distinct ads and click total per user.

    ``collect_set`` aggregates partially before the shuffle and its size is
    bounded by the number of distinct ads, so a hot user stays cheap.
    """
    return clicks.groupBy("user_id").agg(
        F.sort_array(F.collect_set("ad_id")).alias("ads"),
        F.count(F.lit(1)).alias("clicks"),
    )


def top_ads(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked ads, ties by ad id, with ranks 1..k.

    The limit runs as a per-partition top-k merged into one small result, so
    only ``k`` rows per task reach the final ordering.
    """
    counted = clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    order = [F.col("clicks").desc(), F.col("ad_id").asc()]
    top = counted.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "ad_id", "clicks")


def enrich_with_users(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Each click with the clicking user's gender and level; unknown users keep nulls."""
    attrs = users.select(F.col("id").alias("user_id"), "gender", "user_level")
    return clicks.join(attrs, "user_id", "left").select(
        "kafka_partition", "kafka_offset", "day", "user_id", "ad_id", "gender", "user_level")


def key_skew(clicks: DataFrame, fraction: float = 0.01, share: float = 0.01, seed: int = 17,
             min_sample: int = 10_000) -> DataFrame:
    """Users whose estimated share of all clicks is at least ``share``.

    Shares are estimated from a uniform sample; the fraction is raised so the
    sample holds about ``min_sample`` rows, and at fraction 1 the answer is exact.
    """
    n = clicks.count()
    if n == 0:
        return clicks.sparkSession.createDataFrame([], "user_id bigint, est_share double")
    f = max(fraction, min(1.0, min_sample / n))
    sample = clicks if f >= 1.0 else clicks.sample(False, f, seed)
    per_user = sample.groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"))
    est = per_user.select("user_id", (F.col("hits") / F.lit(f * n)).alias("est_share"))
    return est.where(F.col("est_share") >= share).select(
        "user_id", F.least(F.col("est_share"), F.lit(1.0)).alias("est_share"))


def ordering_users(orders: DataFrame) -> DataFrame:
    """Distinct integer user ids of valid order records."""
    return (orders.where(F.col("user_id").rlike(r"^[0-9]+\z"))
            .select(F.col("user_id").try_cast("bigint").alias("user_id"))
            .where(F.col("user_id").isNotNull()).distinct())


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def click_log_ingest_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Batch ingest: valid clicks written partitioned by day, bad records to a quarantine."""
    out_dir = out_dir or new_job_dir(spark, "click_ingest")
    log = read_table(spark, folder, "click_log")
    write_parquet(rejected_clicks(log), f"{out_dir}/quarantine")
    return write_parquet(valid_clicks(log, CLICK_COLUMNS), f"{out_dir}/clicks", partition_by=["day"]).select(
        *CLICK_COLUMNS)


def ad_click_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks per (UTC day, user, ad), stored as a table partitioned by day."""
    counts = daily_counts(load_clicks(spark, folder, ["day", "user_id", "ad_id"]))
    out = write_parquet(counts, f"{new_job_dir(spark, 'daily_counts')}/counts", partition_by=["day"],
                        sort_by=["user_id", "ad_id"])
    return out.select("day", "user_id", "ad_id", "clicks")


def ad_blacklist(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users with some (day, ad) count at or above ``threshold``, stored keyed by user."""
    users = blacklist_from_counts(daily_counts(load_clicks(spark, folder, ["day", "user_id", "ad_id"])), threshold)
    return write_parquet(users, f"{new_job_dir(spark, 'blacklist')}/blacklist", sort_by=["user_id"])


def blocked_click_filter(spark: SparkSession, folder: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Valid clicks of users not on the blacklist, on every day."""
    clicks = load_clicks(spark, folder)
    listed = blacklist_from_counts(daily_counts(clicks), threshold)
    return remove_blocked(clicks, listed).select(*CLICK_COLUMNS)


def ad_click_publish(spark: SparkSession, folder: str, topic: str = "ad_click_clean") -> DataFrame:
    """Valid clicks re-encoded as keyless message records and written to a folder named after ``topic``."""
    records = encode_clicks(load_clicks(spark, folder), topic)
    return write_parquet(records, f"{new_job_dir(spark, 'click_publish')}/{topic}")


def user_ad_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: the sorted distinct ads clicked and the click total."""
    return ads_per_user(load_clicks(spark, folder, ["user_id", "ad_id"]))


def top_ads_by_clicks(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most clicked ads with their ranks."""
    return top_ads(load_clicks(spark, folder, ["ad_id"]), k)


def click_user_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid click with the clicking user's gender and level."""
    return enrich_with_users(load_clicks(spark, folder), read_table(spark, folder, "user_info"))


def click_key_skew(spark: SparkSession, folder: str, fraction: float = 0.01, share: float = 0.01,
                   seed: int = 17) -> DataFrame:
    """Users whose share of all valid clicks, estimated from a sample, is at least ``share``."""
    return key_skew(load_clicks(spark, folder, ["user_id"]), fraction, share, seed)


def click_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample of stored click rows, replays included."""
    # Read without spreading, so the same seed on the same files draws the same rows.
    return read_table(spark, folder, "click_log").sample(False, fraction, seed)


def users_click_and_order(spark: SparkSession, folder: str) -> DataFrame:
    """Users who both clicked an ad and placed an order."""
    clickers = valid_clicks(read_table(spark, folder, "click_log"), ["user_id"], replays=True).distinct()
    buyers = ordering_users(valid_orders(read_table(spark, folder, "order_log")))
    return clickers.join(buyers, "user_id", "left_semi")


def users_click_without_order(spark: SparkSession, folder: str) -> DataFrame:
    """Click user ids minus ordering users, repeats of the rest kept."""
    clickers = load_clicks(spark, folder, ["user_id"])
    buyers = ordering_users(valid_orders(read_table(spark, folder, "order_log")))
    return clickers.join(buyers, clickers["user_id"].eqNullSafe(buyers["user_id"]), "left_anti")


def distinct_click_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw click payloads with the number of records carrying each."""
    records = distinct_records(read_table(spark, folder, "click_log"), ["value"])
    return records.groupBy("value").agg(F.count(F.lit(1)).alias("records"))


def clicks_colocated_by_user(spark: SparkSession, folder: str, n: int = 200,
                             rows_per_file: int = 2_000_000) -> DataFrame:
    """Valid clicks stored in ``n`` buckets by user.

    The bucket is Spark's own bucket id for ``user_id`` (``pmod(hash, n)``), so a
    later join or aggregation on ``user_id`` reads the buckets without a shuffle.
    The layout is sized from the data: a first aggregate counts the rows of each
    bucket (``n`` small rows), and a bucket gets one writer task per
    ``rows_per_file`` rows, rows being spread over its writers by a hash of the
    record key.  A bucket holding a hot user is thus written by many tasks in
    parallel, while ordinary buckets get one file each.
    """
    out = new_job_dir(spark, "clicks_by_user")
    # Stored once, since the log would be parsed again for each of the steps below.
    clicks = write_parquet(load_clicks(spark, folder).select("kafka_partition", "kafka_offset", "user_id", "ad_id", "day"), f"{out}/clicks")
    bucketed = clicks.withColumn("_bucket", F.pmod(F.hash("user_id"), F.lit(n)))
    layout = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        "_writers", F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file))).cast("int"))
    # One row per non-empty bucket (at most n): the first writer task of each bucket.
    layout = layout.withColumn(
        "_first", (F.sum("_writers").over(Window.orderBy("_bucket")) - F.col("_writers")).cast("int"))
    tasks = layout.agg(F.sum("_writers")).collect()[0][0] or 1
    placed = bucketed.join(F.broadcast(layout.select("_bucket", "_first", "_writers")), "_bucket")
    writer = F.col("_first") + F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.col("_writers")).cast("int")
    spread = placed.repartitionById(int(tasks), writer).select(*clicks.columns)
    name = f"clicks_by_user_{out.rsplit('/', 1)[-1]}"
    (spread.write.mode("overwrite").bucketBy(n, "user_id").sortBy("user_id")
     .option("path", f"{out}/table").saveAsTable(name))
    stored = spark.table(name)
    return stored.select("*", F.pmod(F.hash("user_id"), F.lit(n)).alias("bucket"))


def click_order_window_join(spark: SparkSession, folder: str, width: str = "1 hour") -> DataFrame:
    """Per (user, hourly event-time window): clicks and new orders, where both occur.

    Each side is aggregated to one row per (user, window) before the join, so a
    heavy clicker adds one row per window rather than one per click.
    """
    from kestrel.streaming.orders import creation_records

    clicks = load_clicks(spark, folder, ["user_id", "click_ts"]).groupBy(
        "user_id", F.window("click_ts", width).start.alias("window_start")).agg(F.count(F.lit(1)).alias("clicks"))
    created = creation_records(valid_orders(read_table(spark, folder, "order_log")))
    orders_per = created.groupBy(F.col("o_user").alias("user_id"),
                                 F.window("create_ts", width).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"))
    return clicks.join(orders_per, ["user_id", "window_start"]).select("user_id", "window_start", "clicks", "orders")


def click_order_attribution_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the click-to-order attribution join (the streaming job's answer)."""
    from kestrel.streaming.orders import attribute_clicks, creation_records

    created = creation_records(valid_orders(read_table(spark, folder, "order_log")))
    return attribute_clicks(load_clicks(spark, folder), created)


def click_partition_profile(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    """Rows per partition when valid clicks are hash-partitioned by user into ``n`` partitions.

    A layout check before co-locating clicks by user: a partition far above
    the mean shows the users that a plain hash layout cannot spread.
    """
    return rows_per_hash_partition(load_clicks(spark, folder, ["user_id"]), n, "user_id")


def regional_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC day, area, city, ad), areas and cities as written."""
    return clicks.groupBy("day", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def ad_clicks_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Daily clicks of every ad per area and city: the regional report of the click pipeline.

    Replays count once; partial aggregation keeps the shuffle to one row per
    task and key however the clicks are skewed.
    """
    return regional_counts(load_clicks(spark, folder, ["day", "area", "city", "ad_id"]))


def last_click_before(orders: DataFrame, clicks: DataFrame, within: int = 3600) -> DataFrame:
    """``orders`` (user_id, create_ts) with ``ad_id``, the user's last click in the ``within`` seconds up to the order; null without one.

    Clicks and orders are swept together in slots of ``within`` seconds per user.
    An order needs the last click before it in its own slot, or else the last one
    of the slot before, so no order is compared with each click of a busy user.
    """
    slot = lambda ts: F.floor(F.unix_seconds(ts) / within).alias("slot")
    click = F.struct("click_ts", "kafka_partition", "kafka_offset", "ad_id")
    seen = clicks.where(F.col("user_id").isNotNull()).select("user_id", slot("click_ts"), F.col("click_ts").alias("at"), click.alias("click"),
                                                             F.lit(None).cast(orders.schema).alias("order"))
    both = seen.unionByName(orders.select("user_id", slot("create_ts"), F.col("create_ts").alias("at"), F.lit(None).cast(seen.schema["click"].dataType).alias("click"),
                                          F.struct(*orders.columns).alias("order")))
    sweep = Window.partitionBy("user_id", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = both.withColumn("own", F.max("click").over(sweep)).where(F.col("order").isNotNull())
    before = seen.groupBy(F.col("user_id").alias("_user"), (F.col("slot") + 1).alias("_slot")).agg(F.max("click").alias("before"))
    found = placed.join(before, (F.col("user_id") == F.col("_user")) & (F.col("slot") == F.col("_slot")), "left").withColumn("last", F.coalesce("own", "before"))
    near = F.unix_micros("order.create_ts") - F.unix_micros("last.click_ts") <= within * 1_000_000
    return found.select("order.*", F.when(near, F.col("last.ad_id")).alias("ad_id"))


def ad_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per UTC day and ad, each order credited to its buyer's last click in the hour before."""
    orders = valid_orders(read_table(spark, folder, "order_log"), ["id", "order_status", "user_id", "create_time", "total_amount", "kafka_ts"])
    created = orders.withColumn("create_ts", parse_utc(F.col("create_time"))).where(
        (F.col("order_status") == "1001") & F.col("user_id").rlike(r"^[0-9]+\z") & F.col("create_ts").isNotNull())
    created = created.withColumn("user_id", F.col("user_id").try_cast("bigint")).where(F.col("user_id").isNotNull())
    credited = last_click_before(latest_per_order(created).select("user_id", "create_ts", "total_amount"), load_clicks(spark, folder))
    return credited.groupBy(F.to_date(utc_date_text(F.col("create_ts"))).alias("day"), "ad_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("total_amount", F.lit(0.0))).alias("amount"))


def count_revisions(clicks: DataFrame) -> DataFrame:
    """Every published state of each ad's daily count, from clicks with their ``day`` and arrival time ``kafka_ts``.

    Counts are published when a UTC day ends.  A click that arrives after its own
    day was closed enters with the publication of the day it arrived on.
    """
    published = F.greatest(F.to_date(utc_date_text(F.col("kafka_ts"))), F.col("day")).alias("published_on")
    added = clicks.groupBy("day", "ad_id", published).agg(F.count(F.lit(1)).alias("added"))
    so_far = Window.partitionBy("day", "ad_id").orderBy("published_on")
    return added.select("day", "ad_id", "published_on", F.row_number().over(so_far).alias("revision"), "added", F.sum("added").over(so_far).alias("clicks"))


def ad_click_count_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """History of the published daily counts per ad, by which invoices are corrected for late clicks."""
    return count_revisions(load_clicks(spark, folder, ["day", "ad_id", "kafka_ts"]))
