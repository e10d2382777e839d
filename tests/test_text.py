"""Value text: numbers, white space, cuts and times."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletale.functions.text import UNTIDY_RUN, iso_time, js_number, readable_time, value_text


def test_doubles_print_like_javascript(spark):
    cases = {
        5.0: "5", 1e7: "10000000", 1e-4: "0.0001", -0.0: "0", 0.0: "0", 1e21: "1e+21", 1e-7: "1e-7",
        33.333333333333336: "33.333333333333336", 0.1: "0.1", 12.5: "12.5", 1e-6: "0.000001",
        2.82879384806159e17: "282879384806159000", -2.5: "-2.5", 123456789012.5: "123456789012.5",
        1.5e-7: "1.5e-7", 1.7976931348623157e308: "1.7976931348623157e+308",
    }
    df = spark.createDataFrame([(k,) for k in cases], "x double")
    got = {r.x: r.s for r in df.select("x", js_number(F.col("x")).alias("s")).collect()}
    for k, want in cases.items():
        assert got[k] == want, (k, got[k], want)


def test_single_spaces_are_left_alone(spark):
    cases = {"a b c": (0, "a b c"), "a  b": (1, "a b"), "a \t b\u3000 c d": (2, "a b c d"), "a\u2009\u2028b \n": (2, "a b"), " a": (0, "a"), "ü\u200bя": (0, "ü\u200bя")}
    df = spark.createDataFrame([(s,) for s in cases], "s string")
    got = {r.s: (r.n, r.v) for r in df.select("s", F.regexp_count("s", F.lit(UNTIDY_RUN)).alias("n"), value_text(F.col("s"), T.StringType()).alias("v")).collect()}
    assert got == cases


def test_tidy_collapses_white_space_and_cuts(spark):
    rows = [
        ("a\tb\nc\u00a0d\ufeffe",),
        ("   ",),
        ("x" * 400,),
        ("y" * 401,),
        (None,),
        ("  pad  ",),
    ]
    df = spark.createDataFrame(rows, "s string")
    got = [r.v for r in df.select(value_text(F.col("s"), T.StringType()).alias("v")).collect()]
    assert got[0] == "a b c d e"
    assert got[1] is None
    assert got[2] == "x" * 400
    assert got[3] == "y" * 400 + "..."
    assert got[4] is None
    assert got[5] == "pad"


def test_scalars_and_json(spark):
    schema = (
        "i int, b boolean, arr array<string>, st struct<w:double,h:double,d:double>, bin binary"
    )
    df = spark.createDataFrame([(0, False, ["", " red", None], (5.0, None, 1e7), bytearray(b"x"))], schema)
    types = {f.name: f.dataType for f in df.schema.fields}
    r = df.select(*[value_text(F.col(c), types[c]).alias(c) for c in df.columns]).first()
    assert r.i == "0"
    assert r.b == "false"
    assert r.arr == '[""," red",null]'
    assert r.st == '{"w":5,"h":null,"d":10000000}'
    assert r.bin is None


def test_iso_and_readable_time_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 7, 179999, tzinfo=dt.timezone.utc),)], "t timestamp")
        r = df.select(iso_time(F.col("t"), T.TimestampType()).alias("iso")).select(
            "iso", readable_time(F.col("iso")).alias("r")
        ).first()
        assert r.iso == "2024-01-01T00:00:07.179Z"
        assert r.r == "2024-01-01 00:00:07Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
