"""Order and order-detail jobs: parsing, cleaning, latest state and sale details.

Orders arrive as JSON on ``order_log`` (one record per status change) and
details on ``order_detail_log``.  Text fields are kept exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import age_in_years, parse_utc, utc_date_text, utc_hour_text
from kestrel.functions.records import DETAIL_COLUMNS, ORDER_COLUMNS, parse_details, parse_orders, rows_where
from kestrel.functions.text import decimal_value, mask_phone
from kestrel.operators.nearest import nearest_gap
from kestrel.operators.ordering import number_rows
from kestrel.operators.runs import fold_runs
from kestrel.operators.together import best_partners
from kestrel.session import new_job_dir
from kestrel.sources.sinks import write_parquet
from kestrel.sources.tables import read_table

DEFAULT_AS_OF = "2026-03-16"
LATEST_COLUMNS = ["id", "user_id", "province_id", "order_status", "operate_time", "tracking_no",
                  "total_amount", "updated_at"]


def valid_orders(order_log: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per valid order record (replays collapsed after parsing, see ``valid_clicks``).

    ``columns`` are those to carry on besides the record's partition and offset.
    """
    parsed = rows_where(parse_orders(order_log), ["topic", *dict.fromkeys(["kafka_partition", "kafka_offset", *columns])])
    return parsed.distinct().drop("topic")


def rejected_orders(order_log: DataFrame) -> DataFrame:
    bad = rows_where(parse_orders(order_log), ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "value"],
                     keep=False)
    return bad.distinct()


def valid_details(detail_log: DataFrame) -> DataFrame:
    """One row per valid detail record (replays collapsed after parsing)."""
    parsed = rows_where(parse_details(detail_log), ["topic", *DETAIL_COLUMNS])
    return parsed.distinct().drop("topic")


def clean(orders: DataFrame) -> DataFrame:
    """Mask phones and derive the UTC creation time, date and two-digit hour."""
    create_ts = parse_utc(F.col("create_time"))
    cleaned = orders.withColumn("create_ts", create_ts)
    return cleaned.select(
        "kafka_partition", "kafka_offset", "id", "user_id", "order_status", "total_amount",
        mask_phone(F.col("consignee_tel")).alias("masked_tel"),
        "create_ts",
        utc_date_text(F.col("create_ts")).alias("create_date"),
        utc_hour_text(F.col("create_ts")).alias("create_hour"),
    )


def latest_per_order(orders: DataFrame) -> DataFrame:
    """Each order's last-arrived record by (kafka_ts, partition, offset), all fields kept.

    ``updated_at`` is the winning record's ``kafka_ts``.  ``max_by`` over a
    struct is an ordinary aggregate with partial aggregation, so repeated ids
    collapse before the shuffle.
    """
    order_key = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    fields = [c for c in orders.columns if c != "id"]
    latest = orders.groupBy("id").agg(F.max_by(F.struct(*fields), order_key).alias("r"))
    return latest.select("id", *[F.col(f"r.{c}").alias(c) for c in fields],
                         F.col("r.kafka_ts").alias("updated_at"))


def user_attributes(users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return users.select(
        F.col("id").alias("u_id"),
        F.col("gender").alias("user_gender"),
        F.col("user_level"),
        F.coalesce(age_in_years(F.col("birthday"), as_of), F.lit(0)).alias("user_age"),
    )


def sale_details(orders: DataFrame, details: DataFrame, users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Details joined to their order and the ordering user (the 12-column sale record).

    ``orders`` must carry ``id, order_status, create_time, user_id``.
    """
    o = orders.select(F.col("id").alias("order_id"), "order_status", "create_time", "user_id")
    d = details.select(F.col("detail_id").alias("order_detail_id"), "order_id", "sku_id", "sku_name", "order_price")
    return enrich_sales(d.join(o, "order_id", "inner"), users, as_of)


def enrich_sales(pairs: DataFrame, users: DataFrame, as_of: str = DEFAULT_AS_OF, extra: list[str] = ()) -> DataFrame:
    """Complete matched (order, detail) rows into sale records.

    Users are joined on the integer form of ``user_id``; a missing user gives
    null text and age 0.  The price is ``order_price`` as a number, 0 when
    missing or not numeric, and ``dt`` the UTC creation date.
    """
    u = user_attributes(users, as_of)
    enriched = pairs.join(u, F.col("user_id").try_cast("bigint") == F.col("u_id"), "left")
    price = decimal_value(F.col("order_price"))
    dt = utc_date_text(parse_utc(F.col("create_time")))
    return enriched.select(
        "order_detail_id", *extra, "order_id", "order_status", "create_time", "user_id", "sku_id",
        "user_gender", F.coalesce(F.col("user_age"), F.lit(0)).alias("user_age"), "user_level",
        F.coalesce(price, F.lit(0.0)).alias("sku_price"),
        "sku_name", dt.alias("dt"),
    )


def order_sort(latest: DataFrame) -> DataFrame:
    """Latest orders in total order: amount descending (nulls last), then id as an integer."""
    keyed = latest.select("id", "total_amount", F.col("id").cast("decimal(38,0)").alias("_id_num"))
    ranked = number_rows(keyed, F.col("total_amount").desc_nulls_last(), F.col("_id_num").asc())
    return ranked.select("pos", "id", "total_amount")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def order_json_parse(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed order records; malformed payloads go to a quarantine folder."""
    out_dir = out_dir or new_job_dir(spark, "order_parse")
    log = read_table(spark, folder, "order_log")
    write_parquet(rejected_orders(log), f"{out_dir}/quarantine")
    return valid_orders(log)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order records with masked phones and UTC creation time, date and hour."""
    return clean(valid_orders(read_table(spark, folder, "order_log")))


def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order id's last-arrived valid record (the upserted order table)."""
    return latest_per_order(valid_orders(read_table(spark, folder, "order_log"))).select(*LATEST_COLUMNS)


def _latest_full(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_order(valid_orders(read_table(spark, folder, "order_log")))


def load_details(spark: SparkSession, folder: str) -> DataFrame:
    return valid_details(read_table(spark, folder, "order_detail_log"))


def sale_detail(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Batch sale details against each order's latest record, stored partitioned by dt."""
    rows = sale_details(_latest_full(spark, folder), load_details(spark, folder),
                        read_table(spark, folder, "user_info"), as_of)
    return write_parquet(rows, f"{new_job_dir(spark, 'sale_detail')}/sale_detail", partition_by=["dt"]).select(
        *rows.columns)


def orders_per_status(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order records per status, null status as its own group."""
    orders = valid_orders(read_table(spark, folder, "order_log"))
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("records"))


def sku_price_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, count and mean of numeric detail prices per sku (the sum/count accumulator)."""
    d = load_details(spark, folder).withColumn("price", decimal_value(F.col("order_price")))
    agg = d.groupBy("sku_id").agg(F.sum("price").alias("price_sum"), F.count("price").alias("price_count"))
    return agg.select("sku_id", "price_sum", "price_count",
                      F.when(F.col("price_count") > 0, F.col("price_sum") / F.col("price_count")).alias("mean_price"))


def quantity_int_mean(details: DataFrame) -> DataFrame:
    """Truncated integer mean of integer ``sku_num`` per sku: sum ``div`` count, toward zero.

    The (sum, count) pair is an ordinary partial aggregate, so the mean of a
    sku with many details is merged from per-task pairs.
    """
    d = details.where(F.col("sku_num").rlike(r"^-?[0-9]+\z"))
    d = d.withColumn("qty", F.col("sku_num").try_cast("bigint")).where(F.col("qty").isNotNull())
    agg = d.groupBy("sku_id").agg(F.sum("qty").alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select("sku_id", F.expr("s div n").alias("mean_qty"))


def sku_quantity_int_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated integer mean of units per detail for each sku."""
    return quantity_int_mean(load_details(spark, folder))


def orders_sorted_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Latest orders by amount descending with 1-based positions, written range-partitioned."""
    ranked = order_sort(latest_orders(spark, folder))
    out = new_job_dir(spark, "orders_by_amount")
    # number_rows leaves each range partition holding consecutive positions in
    # order, so the files are already range-partitioned by pos.
    ranked.write.parquet(out)
    return spark.read.schema(ranked.schema).parquet(out)


def order_detail_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id: its distinct statuses and its detail ids, side by side.

    One tagged union and a single grouping replace two groupings and a join.
    """
    orders = valid_orders(read_table(spark, folder, "order_log")).select(
        F.col("id").alias("order_id"), F.col("order_status").alias("status"),
        F.lit(None).cast("string").alias("detail_id"))
    details = load_details(spark, folder).select(
        "order_id", F.lit(None).cast("string").alias("status"), "detail_id")
    both = orders.unionByName(details)
    return both.groupBy("order_id").agg(
        F.sort_array(F.collect_set("status")).alias("statuses"),
        F.sort_array(F.collect_list("detail_id")).alias("detail_ids"),
    )


def order_detail_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join of latest orders and valid details on order id."""
    latest = latest_orders(spark, folder).select(F.col("id").alias("order_id"), "order_status")
    details = load_details(spark, folder).select("order_id", "detail_id", "sku_id")
    return latest.join(details, "order_id", "full").select("order_id", "order_status", "detail_id", "sku_id")


def status_periods(orders: DataFrame) -> DataFrame:
    """Periods of equal status per order, from its records in the order of arrival."""
    periods = fold_runs(orders, ["id"], F.floor(F.unix_seconds("kafka_ts") / 86400), ["kafka_ts", "kafka_partition", "kafka_offset"], "order_status",
                        {"valid_from": ("kafka_ts", F.min, F.min), "records": ("kafka_offset", F.count, F.sum)})
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("run"))
    return periods.select("id", F.col("run").cast("int").alias("period_no"), "order_status", "valid_from", until.alias("valid_to"), "records")


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which status each order had, from when to when; the last period of an order is open."""
    return status_periods(valid_orders(read_table(spark, folder, "order_log"), ["id", "order_status", "kafka_ts"]))


def unmatched_order_details(spark: SparkSession, folder: str, within: int = 300) -> DataFrame:
    """Order details that the live join leaves out, since no record of their order arrived within ``within`` seconds.

    ``gap_us`` is the distance to the nearest record of the order; ``reason`` tells
    orders that never arrived from those that came too early or too late.
    """
    at = F.unix_micros("kafka_ts").alias("at")
    orders = valid_orders(read_table(spark, folder, "order_log"), ["id", "kafka_ts"]).select(F.col("id").alias("order_id"), at)
    parsed = rows_where(parse_details(read_table(spark, folder, "order_detail_log")),
                        ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "detail_id", "order_id"]).distinct()
    details = parsed.select(F.col("kafka_partition").alias("detail_partition"), F.col("kafka_offset").alias("detail_offset"),
                            F.col("detail_id").alias("order_detail_id"), "order_id", at)
    found = nearest_gap(details, orders, "order_id", "at").where(F.coalesce(F.col("gap") > within * 1_000_000, F.lit(True)))
    reason = F.when(F.col("gap").isNull(), "no_order").otherwise("out_of_time")
    return found.select("detail_partition", "detail_offset", "order_detail_id", "order_id", reason.alias("reason"), F.col("gap").alias("gap_us"))


DOCUMENT_SCHEMA = ("id string, user_id string, order_status string, total_amount double, "
                   "details array<struct<id: string, sku_id: string, sku_name: string, order_price: string, sku_num: string>>")


def order_documents(latest: DataFrame, details: DataFrame) -> DataFrame:
    """One nested document per order with all its details, sorted by detail id and arrival; none gives an empty list."""
    fields = [F.col("detail_id").alias("id"), "sku_id", "sku_name", "order_price", "sku_num"]
    lists = details.groupBy(F.col("order_id").alias("_order")).agg(F.sort_array(F.collect_list(
        F.struct("detail_id", "kafka_partition", "kafka_offset", F.struct(*fields).alias("detail")))).alias("_details"))
    joined = latest.join(lists, F.col("id") == F.col("_order"), "left")
    return joined.select("id", "user_id", "order_status", "total_amount",
                         F.coalesce(F.transform("_details", lambda d: d["detail"]), F.array()).alias("details"))


def encode_documents(documents: DataFrame, topic: str) -> DataFrame:
    """Documents as outbound messages: the id as key and the JSON text as value, both in UTF-8."""
    text = F.to_json(F.struct(*documents.columns), {"ignoreNullFields": "false"})
    return documents.select(F.lit(topic).alias("topic"), F.encode("id", "UTF-8").alias("key"), F.encode(text, "UTF-8").alias("value"))


def decode_documents(messages: DataFrame, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """The documents in the values of such messages."""
    return messages.select(F.from_json(F.decode("value", "UTF-8"), schema).alias("document")).select("document.*")


def order_documents_publish(spark: SparkSession, folder: str, topic: str = "order_documents") -> DataFrame:
    """Publish each order with its details as one JSON message, and read the messages back."""
    orders = valid_orders(read_table(spark, folder, "order_log"), ["id", "user_id", "order_status", "total_amount", "kafka_ts"])
    messages = encode_documents(order_documents(latest_per_order(orders), load_details(spark, folder)), topic)
    return decode_documents(write_parquet(messages, f"{new_job_dir(spark, 'order_documents')}/{topic}"))


def daily_sales_by_buyer_group(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Details, buyers, units and turnover per day of the order and the buyer's gender and level."""
    orders = latest_per_order(valid_orders(read_table(spark, folder, "order_log"), ["id", "order_status", "create_time", "user_id", "kafka_ts"]))
    pairs = load_details(spark, folder).withColumnRenamed("detail_id", "order_detail_id").join(
        orders.select(F.col("id").alias("order_id"), "order_status", "create_time", "user_id"), "order_id")
    sales = enrich_sales(pairs, read_table(spark, folder, "user_info"), as_of, extra=["sku_num"])
    units = F.coalesce(F.when(F.col("sku_num").rlike(r"^-?[0-9]+\z"), F.col("sku_num").try_cast("bigint")), F.lit(0))
    group = ["dt", "user_gender", "user_level"]
    per_user = sales.withColumn("units", units).groupBy(*group, "user_id").agg(
        F.count(F.lit(1)).alias("details"), F.sum("units").alias("units"), F.sum(F.col("sku_price") * F.col("units")).alias("amount"))
    return per_user.groupBy(*group).agg(F.sum("details").alias("details"), F.count("user_id").alias("buyers"),
                                        F.sum("units").alias("units"), F.sum("amount").alias("amount"))


def order_turnover_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and turnover per hour of creation, with the day's running total and the same hour of the day before."""
    orders = valid_orders(read_table(spark, folder, "order_log"), ["id", "create_time", "total_amount", "kafka_ts"])
    timed = orders.withColumn("create_ts", parse_utc(F.col("create_time"))).where(F.col("create_ts").isNotNull())
    last = latest_per_order(timed)
    hours = last.groupBy(utc_date_text(F.col("create_ts")).alias("create_date"), utc_hour_text(F.col("create_ts")).alias("create_hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("total_amount", F.lit(0.0))).alias("amount"))
    # From here on there is one row per hour.
    so_far = F.sum("amount").over(Window.partitionBy("create_date").orderBy("create_hour")).alias("amount_so_far")
    before = hours.select(F.date_format(F.date_add(F.to_date("create_date"), 1), "yyyy-MM-dd").alias("create_date"), "create_hour",
                          F.col("orders").alias("_orders"), F.col("amount").alias("_amount"))
    return hours.select("*", so_far).join(before, ["create_date", "create_hour"], "left").select(
        "create_date", "create_hour", "orders", "amount", "amount_so_far",
        F.coalesce("_orders", F.lit(0)).alias("orders_day_before"), F.coalesce("_amount", F.lit(0.0)).alias("amount_day_before"))


def products_bought_together(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each product the ``k`` products most often bought in the same order, for recommendations."""
    details = rows_where(parse_details(read_table(spark, folder, "order_detail_log")), ["order_id", "sku_id"])
    found = best_partners(details.select(F.col("order_id").alias("basket"), F.col("sku_id").alias("item")), k)
    return found.select(F.col("item").alias("sku_id"), "rank", F.col("partner").alias("partner_sku_id"), "shared", "share")
