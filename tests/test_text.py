from pyspark.sql import functions as F

from kestrel.functions.text import contains_literal, is_decimal_text, is_integer_text, mask_phone, split_fields


def test_split_fields_drops_only_trailing_empties(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",), (None,), ("x\ty z",)], "s string")
    got = [r[0] for r in df.select(split_fields(F.col("s"))).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], None, ["x\ty", "z"]]


def test_integer_and_decimal_text(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("ad17",), ("null",), ("99999999999999999999",), (" 1",),
                                ("231.5",), ("NaN",), ("Infinity",), ("",)], "s string")
    got = df.select(is_integer_text(F.col("s")), is_decimal_text(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [
        (True, True), (True, True), (False, False), (False, False), (False, True), (False, False),
        (False, True), (False, False), (False, False), (False, False)]


def test_mask_phone_keeps_four_characters(spark):
    # Phone numbers made up for the test.
    df = spark.createDataFrame([("16462570132",), ("+86 13800001111",), ("123",), (None,)], "t string")
    got = [r[0] for r in df.select(mask_phone(F.col("t"))).collect()]
    assert got == ["1646*******", "+86 *******", "123*******", None]


def test_contains_literal_is_case_sensitive(spark):
    df = spark.createDataFrame([("hello, world",), ("Hello",), (None,), ("say hello",)], "v string")
    assert [r[0] for r in df.select(contains_literal(F.col("v"), "hello")).collect()] == [True, False, False, True]
    assert [r[0] for r in df.select(contains_literal(F.col("v"), "")).collect()] == [True, True, False, True]
