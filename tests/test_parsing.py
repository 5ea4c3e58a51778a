"""Strict typing of raw text, on made-up values covering each rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripscope.functions.parsing import parse_double, parse_int, parse_timestamp

EPOCH = dt.datetime(1970, 1, 1)


@pytest.mark.parametrize("text,value,ok", [
    ("2013-01-05 07:03:00", dt.datetime(2013, 1, 5, 7, 3), True),
    (None, EPOCH, True),
    ("2013-1-5 7:03:00", None, False),
    ("2013-01-32 08:00:00", None, False),
    ("2013-02-29 08:00:00", None, False),
    ("2013-01-05 07:03:00x", None, False),
    ("2013-01-05 24:00:00", None, False),
    ("2013-01-05 23:59:60", None, False),
    ("2013/01/05 07:03:00", None, False),
])
def test_timestamps(spark, text, value, ok):
    df = spark.createDataFrame([(text,)], "s string")
    v, good = parse_timestamp(F.col("s"))
    row = df.select(F.date_format(v, "yyyy-MM-dd HH:mm:ss").alias("v"), good.alias("ok")).first()
    assert row["ok"] == ok
    want = None if value is None else value.strftime("%Y-%m-%d %H:%M:%S")
    if ok:
        assert row["v"] == want


@pytest.mark.parametrize("text,value,ok", [
    ("1.5", 1.5, True), (" 2.25 ", 2.25, True), ("-3e2", -300.0, True), (".5", 0.5, True),
    ("NaN", float("nan"), True), ("Infinity", float("inf"), True), (None, 0.0, True),
    ("1,2", None, False), ("12.5.0", None, False), ("two", None, False), ("1.0d", None, False),
    ("0x1p3", None, False), ("", None, False),
])
def test_doubles(spark, text, value, ok):
    df = spark.createDataFrame([(text,)], "s string")
    v, good = parse_double(F.col("s"))
    row = df.select(v.alias("v"), good.alias("ok")).first()
    assert row["ok"] == ok
    if ok and value == value:
        assert row["v"] == value
    elif ok:
        assert row["v"] != row["v"]


@pytest.mark.parametrize("text,value,ok", [
    ("7", 7, True), ("+7", 7, True), ("-7", -7, True), (None, 1, True),
    ("1.0", None, False), ("two", None, False), (" 7", None, False), ("99999999999", None, False),
])
def test_ints(spark, text, value, ok):
    df = spark.createDataFrame([(text,)], "s string")
    v, good = parse_int(F.col("s"), 1)
    row = df.select(v.alias("v"), good.alias("ok")).first()
    assert row["ok"] == ok
    if ok:
        assert row["v"] == value
