"""Parsers for the message payloads and sensor lines.

Each parser adds typed columns plus a boolean ``_valid`` column computed with
built-in expressions only, so parsing stays inside whole-stage code generation
and the valid and rejected rows come from one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.dates import ts_from_ms, ts_from_seconds, utc_day_of_ms
from kestrel.functions.text import is_decimal_text, is_integer_text, split_fields

CLICK_COLUMNS = ["kafka_partition", "kafka_offset", "click_ts", "day", "area", "city", "user_id", "ad_id"]
DEVICE_COLUMNS = ["arrived_at", "device", "device_type", "signal", "event_ts"]

# Fields of an order record kept as text, in payload order.
ORDER_TEXT_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status", "payment_way",
    "user_id", "img_url", "expire_time", "delivery_address", "create_time", "operate_time", "tracking_no",
    "parent_order_id", "out_trade_no", "trade_body",
]
ORDER_JSON_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ORDER_TEXT_FIELDS]
    + [T.StructField("total_amount", T.DoubleType()), T.StructField("_corrupt", T.StringType())]
)
ORDER_COLUMNS = [
    "kafka_partition", "kafka_offset", "kafka_ts", "id", "user_id", "province_id", "order_status",
    "payment_way", "consignee_tel", "create_time", "operate_time", "tracking_no", "total_amount",
]

# Fields of an order-detail record, all text.
DETAIL_FIELDS = ["id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num"]
DETAIL_JSON_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in DETAIL_FIELDS] + [T.StructField("_corrupt", T.StringType())]
)
DETAIL_COLUMNS = [
    "kafka_partition", "kafka_offset", "kafka_ts", "detail_id", "order_id", "sku_id", "sku_name",
    "order_price", "sku_num",
]


_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}


def _whole_json_object(value: Column, corrupt: Column) -> Column:
    # A field of the wrong type leaves a partial record and the corrupt text;
    # only a payload that still parses as an object is a complete record.
    # The parser stops at the object's end: as the first of two elements, text behind it shows.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2, F.lit(False))
    return alone & F.when(corrupt.isNull(), F.lit(True)).otherwise(F.json_object_keys(value).isNotNull())


def _numbers_as_text(value: Column, fields: list[str]) -> Column:
    """Quote bare numbers in text fields, since the parser would write them anew (12.50 as 12.5)."""
    bare = rf'"({"|".join(fields)})"\s*:\s*(-?[0-9][-+.0-9eE]*)'
    return F.when(value.rlike(bare), F.regexp_replace(value, bare, '"$1":"$2"')).otherwise(value)


def _text_id(value: Column) -> Column:
    """Whether the object's own ``id`` is a string; the type is looked up only where some ``id`` isn't one."""
    found = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), "$.id", "variant"))
    return F.when(value.rlike(r'"id"\s*:\s*[^"\s]'), found == "STRING").otherwise(F.lit(True))


def parse_clicks(log: DataFrame) -> DataFrame:
    """Parse ``ms area city user_id ad_id`` click payloads.

    A payload is valid when it splits on single spaces (trailing empty fields
    dropped) into exactly five fields whose first, fourth and fifth are 64-bit
    integers.  Epoch seconds are kept as they are and read as milliseconds.
    The split is a column of its own, so the optimizer computes it once per
    row instead of inlining it into every derived field.
    """
    split = log.withColumn("_parts", split_fields(F.col("value"), " "))
    ms, user, ad = F.get("_parts", 0), F.get("_parts", 3), F.get("_parts", 4)
    checked = split.withColumn("_valid", F.coalesce(
        (F.size("_parts") == 5) & is_integer_text(ms) & is_integer_text(user) & is_integer_text(ad), F.lit(False)))
    valid = F.col("_valid")
    typed = checked.withColumn("ms", F.when(valid, ms.cast("bigint")))
    return typed.select(
        *log.columns,
        ts_from_ms(F.col("ms")).alias("click_ts"),
        utc_day_of_ms(F.col("ms")).alias("day"),
        F.when(valid, F.get("_parts", 1)).alias("area"),
        F.when(valid, F.get("_parts", 2)).alias("city"),
        F.when(valid, user.cast("bigint")).alias("user_id"),
        F.when(valid, ad.cast("bigint")).alias("ad_id"),
        "ms",
        "_valid",
    )


def parse_device_lines(lines: DataFrame) -> DataFrame:
    """Parse ``device device_type signal epoch_seconds`` sensor lines.

    Valid lines split on single spaces into exactly four fields, the signal a
    finite decimal number and the time a base-10 integer.
    """
    split = lines.withColumn("_parts", split_fields(F.col("line"), " "))
    signal, seconds = F.get("_parts", 2), F.get("_parts", 3)
    checked = split.withColumn("_valid", F.coalesce(
        (F.size("_parts") == 4) & is_decimal_text(signal) & is_integer_text(seconds), F.lit(False)))
    valid = F.col("_valid")
    return checked.select(
        *lines.columns,
        F.when(valid, F.get("_parts", 0)).alias("device"),
        F.when(valid, F.get("_parts", 1)).alias("device_type"),
        F.when(valid, signal.cast("double")).alias("signal"),
        ts_from_seconds(F.when(valid, seconds.cast("bigint"))).alias("event_ts"),
        "_valid",
    )


def parse_orders(log: DataFrame) -> DataFrame:
    """Parse JSON order payloads with a declared schema.

    Valid when the payload is one complete JSON object whose ``id`` is a
    string of decimal digits.  ``total_amount`` is null unless it is a JSON
    number; other fields keep their text, numbers included.
    """
    rec = F.from_json(_numbers_as_text(F.col("value"), ORDER_TEXT_FIELDS[1:]), ORDER_JSON_SCHEMA, _JSON_OPTIONS)
    parsed = log.withColumn("_rec", rec)
    valid = F.coalesce(
        F.col("_rec.id").rlike(r"^[0-9]+\z") & _text_id(F.col("value")) & _whole_json_object(F.col("value"), F.col("_rec._corrupt")),
        F.lit(False),
    )
    return parsed.select(
        *log.columns,
        *[F.col(f"_rec.{name}").alias(name) for name in ORDER_TEXT_FIELDS],
        F.col("_rec.total_amount").alias("total_amount"),
        valid.alias("_valid"),
    )


def parse_details(log: DataFrame) -> DataFrame:
    """Parse JSON order-detail payloads; valid with non-null ``id`` and ``order_id``."""
    rec = F.from_json(_numbers_as_text(F.col("value"), DETAIL_FIELDS), DETAIL_JSON_SCHEMA, _JSON_OPTIONS)
    parsed = log.withColumn("_rec", rec)
    valid = F.coalesce(
        F.col("_rec.id").isNotNull()
        & F.col("_rec.order_id").isNotNull()
        & _whole_json_object(F.col("value"), F.col("_rec._corrupt")),
        F.lit(False),
    )
    return parsed.select(
        *log.columns,
        F.col("_rec.id").alias("detail_id"),
        *[F.col(f"_rec.{name}").alias(name) for name in DETAIL_FIELDS if name != "id"],
        valid.alias("_valid"),
    )


def rows_where(parsed: DataFrame, columns: list[str], flag: str = "_valid", keep: bool = True) -> DataFrame:
    """Rows of a parsed frame whose ``flag`` equals ``keep``, projected to ``columns``.

    Written as a generator (0 or 1 output row per input row) rather than a
    filter: the optimizer pushes a filter below the parsing projection and
    inlines the whole parse into the predicate, so every row would be split
    or JSON-decoded several times.  A generator keeps the parse computed once.
    """
    test = F.col(flag) if keep else ~F.col(flag)
    one = F.array(F.struct(*[F.col(c) for c in columns]))
    return parsed.select(F.inline(F.filter(one, lambda _: test)))
