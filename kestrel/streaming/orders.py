"""Streaming order jobs: latest-state upserts and stream-stream joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.dates import parse_utc
from kestrel.functions.records import CLICK_COLUMNS, parse_clicks, parse_details, parse_orders, rows_where
from kestrel.plans.orders import DEFAULT_AS_OF, enrich_sales
from kestrel.session import new_job_dir
from kestrel.sources.tables import read_stream, read_table
from kestrel.streaming.interval_join import IntervalJoin, Side
from kestrel.streaming.ledger import BatchLedger
from kestrel.streaming.offsets import publish_unread
from kestrel.streaming.runner import drain

UPSERT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("province_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("operate_time", T.StringType()),
    T.StructField("tracking_no", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
])
SALE_STREAM_SCHEMA = T.StructType([
    T.StructField("order_detail_id", T.StringType()),
    T.StructField("order_partition", T.IntegerType()),
    T.StructField("order_offset", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("create_time", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("user_gender", T.StringType()),
    T.StructField("user_age", T.IntegerType()),
    T.StructField("user_level", T.StringType()),
    T.StructField("sku_price", T.DoubleType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("dt", T.StringType()),
])
ATTRIBUTION_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("click_partition", T.IntegerType()),
    T.StructField("click_offset", T.LongType()),
    T.StructField("click_ts", T.TimestampType()),
    T.StructField("create_ts", T.TimestampType()),
])
ORDERS = Side("orders", T.StructType([
    T.StructField("o_id", T.StringType()),
    T.StructField("order_partition", T.IntegerType()),
    T.StructField("order_offset", T.LongType()),
    T.StructField("o_ts", T.TimestampType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("create_time", T.StringType()),
    T.StructField("user_id", T.StringType()),
]), "o_ts")
DETAILS = Side("details", T.StructType([
    T.StructField("order_detail_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("order_price", T.StringType()),
    T.StructField("d_ts", T.TimestampType()),
]), "d_ts")
CLICKS = Side("clicks", T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("click_ts", T.TimestampType()),
]), "click_ts")
CREATED = Side("created", T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("o_user", T.LongType()),
    T.StructField("create_ts", T.TimestampType()),
]), "create_ts")
BATCH_JOIN_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("detail_id", T.StringType()),
    T.StructField("sku_id", T.StringType()),
])


def _latest_by_arrival(df: DataFrame) -> DataFrame:
    key = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    fields = [c for c in UPSERT_SCHEMA.fieldNames() if c != "id"]
    latest = df.groupBy("id").agg(F.max_by(F.struct(*fields), key).alias("r"))
    return latest.select("id", *[F.col(f"r.{c}").alias(c) for c in fields])


def order_upsert_latest(spark: SparkSession, folder: str, work: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep each order id's last-arrived record, committed exactly once with the read offsets.

    Each batch stages the latest record per id it saw, its quarantine and the
    offsets read so far under one marker.  The table is the newest staged record per
    id; taking the maximum is indifferent to replays and batch splits.
    """
    work = work or new_job_dir(spark, "order_upsert")
    ledger = BatchLedger(spark, f"{work}/tables", f"{work}/checkpoint")
    stream = read_stream(spark, folder, "order_log", files_per_batch)

    def stage_all(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_orders(batch)
        ledger.stage("orders", _latest_by_arrival(rows_where(parsed, UPSERT_SCHEMA.fieldNames())), batch_id)
        bad = rows_where(parsed, ["topic", "kafka_partition", "kafka_offset", "value"], keep=False)
        ledger.stage("quarantine", bad.distinct(), batch_id)

    drain(stream, f"{work}/checkpoint", lambda b, i: publish_unread(ledger, b, i, lambda rows: stage_all(rows, i)))
    latest = _latest_by_arrival(ledger.read("orders", UPSERT_SCHEMA))
    return latest.select("id", "user_id", "province_id", "order_status", "operate_time", "tracking_no",
                         "total_amount", F.col("kafka_ts").alias("updated_at"))


def compact_latest_orders(spark: SparkSession, work: str) -> None:
    """Fold the published per-batch latest records of an upsert run into one base."""
    BatchLedger(spark, f"{work}/tables").compact("orders", UPSERT_SCHEMA, _latest_by_arrival)


def both_logs(spark: SparkSession, folder: str, names: tuple[str, str], files_per_batch: int | None) -> DataFrame:
    """Two message logs as one stream, so that each batch commits both; ``log`` tells them apart."""
    first, second = (read_stream(spark, folder, n, files_per_batch).withColumn("log", F.lit(n)) for n in names)
    return first.unionByName(second)


def match_details(orders: DataFrame, details: DataFrame, within: int) -> DataFrame:
    """Pairs of an order record and a detail of that order at most ``within`` seconds apart.

    Time is cut into slots, and an order looks into the two that it can reach, so
    an order with very many records is spread over many keys.
    """
    reach = within * 1_000_000
    slot = lambda at: F.floor(at / max(1, 2 * reach))
    o_at, d_at = ORDERS.at(), DETAILS.at()
    o = orders.withColumn("o_slot", F.explode(F.array_distinct(F.array(slot(o_at - reach), slot(o_at + reach)))))
    near = (F.col("o_id") == F.col("order_id")) & (F.col("o_slot") == slot(d_at)) & (F.abs(o_at - d_at) <= reach)
    return o.join(details, near).drop("o_id", "o_slot", "o_ts", "d_ts")


def order_detail_stream_join(spark: SparkSession, folder: str, work: str | None = None,
                             files_per_batch: int | None = None, within: int = 300,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Join order and detail streams arriving in either order within ``within`` seconds.

    Records leave the join's state when the watermark has passed them by
    ``within`` seconds (see :mod:`kestrel.streaming.interval_join`).  Users are a
    static table joined to the matched pairs.  Only matches are emitted, each once.
    """
    work = work or new_job_dir(spark, "order_detail_join")
    users = read_table(spark, folder, "user_info")
    ledger = BatchLedger(spark, f"{work}/tables", f"{work}/checkpoint")

    def sales(orders: DataFrame, details: DataFrame) -> DataFrame:
        rows = enrich_sales(match_details(orders, details, within), users, as_of, extra=["order_partition", "order_offset"])
        return rows.select(*SALE_STREAM_SCHEMA.fieldNames())

    join = IntervalJoin(ledger, ORDERS, DETAILS, within, sales)

    def stage_all(batch: DataFrame, batch_id: int) -> None:
        orders = rows_where(parse_orders(batch.where("log = 'order_log'")),
                            ["id", "kafka_partition", "kafka_offset", "kafka_ts", "order_status", "create_time", "user_id"])
        details = rows_where(parse_details(batch.where("log = 'order_detail_log'")),
                             ["detail_id", "order_id", "sku_id", "sku_name", "order_price", "kafka_ts"])
        join.stage("sale_detail", orders.toDF(*ORDERS.schema.fieldNames()), details.toDF(*DETAILS.schema.fieldNames()), batch_id)

    drain(both_logs(spark, folder, ("order_log", "order_detail_log"), files_per_batch), f"{work}/checkpoint",
          lambda b, i: publish_unread(ledger, b, i, lambda rows: stage_all(rows, i)))
    return ledger.read("sale_detail", SALE_STREAM_SCHEMA)


def creation_records(orders: DataFrame) -> DataFrame:
    """Order creations (status 1001) with a parsed time and an integer user id."""
    created = orders.where((F.col("order_status") == "1001") & F.col("user_id").rlike(r"^[0-9]+\z"))
    create_ts = F.col("create_ts") if "create_ts" in orders.columns else parse_utc(F.col("create_time"))
    created = created.select(F.col("id").alias("order_id"), F.col("user_id").try_cast("bigint").alias("o_user"),
                             create_ts.alias("create_ts"))
    return created.where(F.col("create_ts").isNotNull() & F.col("o_user").isNotNull())


def attribute_clicks(clicks: DataFrame, created: DataFrame, window_s: int = 3600) -> DataFrame:
    """Pairs of an order and the same user's clicks in the ``window_s`` seconds before it.

    Time is cut into slots of ``window_s`` seconds, and an order looks into its
    own slot and the one before, so a busy user's clicks are spread over many keys.
    """
    slot = lambda ts: F.floor(F.unix_seconds(ts) / window_s)
    c = clicks.select(F.col("user_id"), F.col("kafka_partition").alias("click_partition"),
                      F.col("kafka_offset").alias("click_offset"), "click_ts", slot(F.col("click_ts")).alias("click_slot"))
    created = created.withColumn("order_slot", F.explode(F.array(slot(F.col("create_ts")), slot(F.col("create_ts")) - 1)))
    cond = ((F.col("user_id") == F.col("o_user")) & (F.col("click_slot") == F.col("order_slot")) & (F.col("click_ts") <= F.col("create_ts"))
            & (F.col("create_ts") <= F.col("click_ts") + F.expr(f"INTERVAL {window_s} SECONDS")))
    return c.join(created, cond).select("order_id", "user_id", "click_partition", "click_offset", "click_ts",
                                        "create_ts")


def click_order_attribution(spark: SparkSession, folder: str, work: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Stream-stream interval join of new orders with the user's clicks in the hour before.

    Both streams leave the join's state as the watermark passes; clicks that
    arrive days after their order still find it.
    """
    work = work or new_job_dir(spark, "click_attribution")
    ledger = BatchLedger(spark, f"{work}/tables", f"{work}/checkpoint")
    join = IntervalJoin(ledger, CLICKS, CREATED, 3600, attribute_clicks)

    def stage_all(batch: DataFrame, batch_id: int) -> None:
        clicks, created = clicks_and_orders(batch)
        join.stage("pairs", clicks.select(*CLICKS.schema.fieldNames()), created, batch_id)

    drain(both_logs(spark, folder, ("click_log", "order_log"), files_per_batch), f"{work}/checkpoint",
          lambda b, i: publish_unread(ledger, b, i, lambda rows: stage_all(rows, i)))
    return ledger.read("pairs", ATTRIBUTION_SCHEMA)


def clicks_and_orders(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid clicks and order creations of a batch that holds both logs."""
    clicks = rows_where(parse_clicks(batch.where("log = 'click_log'")), CLICK_COLUMNS)
    orders = rows_where(parse_orders(batch.where("log = 'order_log'")), ["id", "order_status", "user_id", "create_time"])
    return clicks, creation_records(orders)


CONVERSION_SCHEMAS = {
    "clicked": T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("ad_id", T.LongType()),
                             T.StructField("user_id", T.LongType())]),
    "bought": T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("user_id", T.LongType())]),
}


def conversions(clicked: DataFrame, bought: DataFrame) -> DataFrame:
    """Per window and ad: distinct users who clicked, and those of them who bought in that window."""
    buyers = bought.distinct().withColumn("buyer", F.lit(1))
    joined = clicked.distinct().join(buyers, ["window_start", "user_id"], "left")
    counts = joined.groupBy("window_start", "ad_id").agg(F.count(F.lit(1)).alias("users"), F.count("buyer").alias("buyers"))
    return counts.withColumn("conversion", F.col("buyers") / F.col("users"))


def ad_conversion_hourly(spark: SparkSession, folder: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """How many of the users who clicked an ad ordered something in the same hour, over the live logs.

    A distinct count can't be added up over batches, so each batch publishes the
    users themselves: one row per hour, ad and user that clicked, and one per
    hour and user that ordered.  Such sets merge in any order and take repeated
    records without harm; the two are joined per hour when the figures are read.
    """
    work = work or new_job_dir(spark, "ad_conversion")
    ledger = BatchLedger(spark, f"{work}/tables", f"{work}/checkpoint")
    hour = lambda ts: F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600).alias("window_start")

    def stage_all(batch: DataFrame, batch_id: int) -> None:
        clicks, created = clicks_and_orders(batch)
        ledger.stage("clicked", clicks.select(hour("click_ts"), "ad_id", "user_id").distinct(), batch_id)
        ledger.stage("bought", created.select(hour("create_ts"), F.col("o_user").alias("user_id")).distinct(), batch_id)

    drain(both_logs(spark, folder, ("click_log", "order_log"), files_per_batch), f"{work}/checkpoint",
          lambda b, i: ledger.publish(b, i, lambda rows: stage_all(rows, i)))
    return conversions(*(ledger.read(name, schema) for name, schema in CONVERSION_SCHEMAS.items()))


def compact_conversions(spark: SparkSession, work: str) -> None:
    """Fold the published user sets of a conversion run into one base each."""
    for name, schema in CONVERSION_SCHEMAS.items():
        BatchLedger(spark, f"{work}/tables").compact(name, schema, DataFrame.distinct)


def stream_batch_join(spark: SparkSession, folder: str, work: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Join orders and details that arrive in the same micro-batch only.

    Both streams are tagged and unioned into one query, so each micro-batch
    holds the rows of both that arrived together; ``foreachBatch`` splits them
    and joins within the batch.  Nothing is kept between batches.
    """
    work = work or new_job_dir(spark, "stream_batch_join")
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", "topic", "value"]
    o = read_stream(spark, folder, "order_log", files_per_batch).select(*cols)
    d = read_stream(spark, folder, "order_detail_log", files_per_batch).select(*cols)
    both = o.unionByName(d)
    ledger = BatchLedger(spark, f"{work}/tables", f"{work}/checkpoint")

    def stage_all(batch: DataFrame, batch_id: int) -> None:
        key = ["topic", "kafka_partition", "kafka_offset"]
        orders = rows_where(parse_orders(batch.where(F.col("topic") == "order_info")),
                            key + ["id", "order_status"]).distinct()
        details = rows_where(parse_details(batch.where(F.col("topic") == "order_lines")),
                             key + ["order_id", "detail_id", "sku_id"]).distinct()
        joined = orders.select(F.col("id").alias("order_id"), "order_status").join(
            details.select("order_id", "detail_id", "sku_id"), "order_id")
        ledger.stage("pairs", joined.select("order_id", "order_status", "detail_id", "sku_id"), batch_id)

    drain(both, f"{work}/checkpoint", lambda b, i: ledger.publish(b, i, lambda rows: stage_all(rows, i)))
    return ledger.read("pairs", BATCH_JOIN_SCHEMA)
