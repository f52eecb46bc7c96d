import datetime as dt

from pyspark.sql import functions as F

from kestrel.functions.records import parse_clicks, parse_details, parse_device_lines, parse_orders
from kestrel.functions.text import decimal_value
from kestrel.sources.tables import MESSAGE_SCHEMA

TS = dt.datetime(2026, 3, 2, 0, 0, 0)


def _log(spark, values, topic="ad_click"):
    rows = [(topic, 0, i, TS, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_click_payloads(spark):
    # Payloads, some deliberately malformed, made up for the test.
    values = [
        "1772409627980 west Rendormé 1000705 4",   # plain
        "1772409627 west city 7 4",                # epoch seconds, still valid
        "1772409627980 west city 7 4 ",            # trailing space dropped
        "1772409627980 west  city 7 4 ",           # doubled space: six fields
        "1772409627980 west city null 4",
        "1772409627980 west city 7 ad17",
        "1772409627980 west city 7",
        "1772409627980 west city 7 4 9",
        "",
        None,
    ]
    got = parse_clicks(_log(spark, values)).orderBy("kafka_offset").select(
        "_valid", "user_id", "ad_id", "day", "area", "click_ts").collect()
    assert [r["_valid"] for r in got] == [True, True, True, False, False, False, False, False, False, False]
    assert got[0]["area"] == "west" and got[0]["user_id"] == 1000705 and got[0]["ad_id"] == 4
    assert got[0]["day"] == dt.date(2026, 3, 2)
    assert got[1]["day"] == dt.date(1970, 1, 21)
    assert got[0]["click_ts"] == dt.datetime(2026, 3, 2, 0, 0, 27, 980000)


def test_device_lines(spark):
    # Sensor lines, some deliberately malformed, made up for the test.
    lines = ["dev-1 co2 231.5 1772409608", "dev-1 co2 NaN 1772409608", "dev-1 co2 231.5",
             "dev-1,co2,231.5,1772409608", "", "dev-2 tuv 10 1772409608000"]
    df = spark.createDataFrame([(TS, s) for s in lines], "arrived_at timestamp, line string")
    got = parse_device_lines(df).select("_valid", "signal", F.unix_seconds("event_ts").alias("s")).collect()
    assert [r[0] for r in got] == [True, False, False, False, False, True]
    assert got[0]["s"] == 1772409608
    assert got[5]["s"] == 1772409608000


def test_order_json(spark):
    # Order records (phone numbers and ids invented), some deliberately truncated, made up for the test.
    values = [
        '{"id": "5000000259", "user_id": "7", "total_amount": 242.98, "consignee_tel": "16462570132"}',
        '{"id": "5000000260", "total_amount": "12.5"}',
        '{"id": "5000000261", "total_amount": 3',
        '{"user_id": "7"}',
        '{"id": "abc"}',
        "",
        None,
    ]
    got = parse_orders(_log(spark, values, "order_info")).orderBy("kafka_offset").select(
        "_valid", "id", "total_amount").collect()
    assert [r[0] for r in got] == [True, True, False, False, False, False, False]
    assert got[0]["total_amount"] == 242.98 and got[1]["total_amount"] is None


def test_detail_json(spark):
    # Detail records, some deliberately broken, made up for the test.
    values = ['{"id": "9", "order_id": "5", "sku_num": "two", "order_price": null}',
              '{"id": "9", "order_id": null}', '{"id": "10", "order_id": "5"']
    got = parse_details(_log(spark, values, "order_lines")).orderBy("kafka_offset").select("_valid").collect()
    assert [r[0] for r in got] == [True, False, False]


def test_extreme_click_times_end_no_job(spark):
    values = ["999999999999999999 a c 7 4", "-9223372036854775808 a c 7 4", "1772409600000 a c 7 4\n"]
    got = parse_clicks(_log(spark, values)).orderBy("kafka_offset").collect()
    assert [(r["_valid"], r["day"], r["click_ts"]) for r in got] == [(True, None, None), (True, None, None), (False, None, None)]


def test_order_payload_is_one_object_with_a_text_id(spark):
    values = ['{"id": "12"}', '{"id": 12}', '{"id": "12"} tail', '{"id": "12"}{"id": "13"}', "{'id': '12'}", '{"id": "12"},{"id": "13"}', None]
    got = parse_orders(_log(spark, values)).orderBy("kafka_offset").collect()
    assert [r["_valid"] for r in got] == [True, False, False, False, False, False, False]


def test_only_finite_decimals_are_prices(spark):
    df = spark.createDataFrame([("12.5",), ("Infinity",), ("12.5d",), ("NaN",), ("3\n",)], "p string")
    assert [r[0] for r in df.select(decimal_value(F.col("p"))).collect()] == [12.5, None, None, None, None]


def test_order_payloads_are_single_objects_with_a_text_id(spark):
    # Payloads, most deliberately malformed, made up for the test.
    values = ['{"id":"1","user_id":12.50,"tracking_no":1e3}', '{"id":"2"} ', '{"x":{"id":5},"id":"3"}', '{"id":"1"}]', '{"id":"1"}] x',
              '{"id":5,"x":{"id":"6"}}', '{"id":null}', '{"id":"7"},{"id":"8"}', '{"id":"9"', '{"id":"1\\n"}', '[{"id":"1"}]', "", None]
    got = parse_orders(_log(spark, values, "order_info")).orderBy("kafka_offset").select("_valid", "user_id", "tracking_no").collect()
    assert [r["_valid"] for r in got] == [True] * 3 + [False] * 10
    assert (got[0]["user_id"], got[0]["tracking_no"]) == ("12.50", "1e3")


def test_documents_keep_every_character(spark):
    from kestrel.plans.orders import DOCUMENT_SCHEMA, decode_documents, encode_documents

    name = 'a "b" \\ /\b\f\n\r\t\x00\x1f\x7f é 中 \U0001f600 \u2028 </script>'
    rows = [(name, None, "", 0.1, [(name, None, name, "1.10", "")]), ("2", "u", None, None, [])]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    messages = encode_documents(documents, "t")
    assert decode_documents(messages).collect() == documents.collect()
    assert '"order_status":null' in bytes(messages.collect()[1]["value"]).decode()
