"""Cleaning rules on edge cases: white space, junk numbers, barcodes, JSON values, names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from stockflow.functions.text import (
    clean_barcode,
    is_number,
    json_stock_value,
    normalize_code,
    strip_text,
    to_integer,
    to_number,
    utc_date,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [("\tK1 ", "K1"), (" K1 ", "K1"), (" K 1 ", "K1"), ("K1\n", "K1"), (None, None), ("", "")],
)
def test_normalize_code(spark, raw, expected):
    assert one(spark, normalize_code, raw) == expected


def test_strip_keeps_inner_spaces(spark):
    assert one(spark, strip_text, "  VES  NORTE ") == "VES  NORTE"


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1e3", 1000.0),
        ("+5", 5.0),
        (".5", 0.5),
        (" 12 ", 12.0),
        ("12.0", 12.0),
        ("-3.5", -3.5),
        ("1,234", 0.0),
        ("1_000", 0.0),
        ("12d", 0.0),
        ("nan", 0.0),
        ("inf", 0.0),
        ("1e400", 0.0),
        ("", 0.0),
        ("-", 0.0),
        ("#N/A", 0.0),
        ("n/a", 0.0),
        (None, 0.0),
    ],
)
def test_to_number(spark, raw, expected):
    assert one(spark, to_number, raw) == expected


@pytest.mark.parametrize("raw, expected", [("3.9", 3), ("-2.5", -2), ("x", 0), ("12.0", 12), (None, 0)])
def test_to_integer_truncates_toward_zero(spark, raw, expected):
    assert one(spark, to_integer, raw) == expected


def test_is_number_null_is_false(spark):
    assert one(spark, is_number, None) is False


@pytest.mark.parametrize(
    "raw, expected",
    [("775001.0", "775001"), ("775 002", "775002"), ("10.05", "10.05"), ("0012345", "0012345"), (None, ""), (" 1.0 ", "1")],
)
def test_clean_barcode(spark, raw, expected):
    assert one(spark, clean_barcode, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("17", 17),
        ("17.0", 17),
        ("17.7", 17),
        ("-3", -3),
        ("-3.9", -3),
        ('"17"', 17),
        ('" 17 "', 17),
        ('"-4"', -4),
        ('"n/a"', None),
        ("null", None),
        ('"1.5"', None),
        ("true", None),
    ],
)
def test_json_stock_value(spark, raw, expected):
    assert one(spark, json_stock_value, raw) == expected


def test_utc_date_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        ts = dt.datetime(2024, 3, 2, 2, 30, tzinfo=dt.timezone.utc)
        got = spark.createDataFrame([(ts,)], "t timestamp").select(utc_date("t").alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.date(2024, 3, 2)


SIZES = {
    0: "0B",
    1: "1.00B",
    1023: "1023.00B",
    1024: "1.00KB",
    1152: "1.12KB",
    1536: "1.50KB",
    1_000_000: "976.56KB",
    1_073_741_824: "1.00GB",
    5_497_558_138_880: "5.00TB",
    3_377_699_720_527_872: "3072.00TB",
}
