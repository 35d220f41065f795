"""Scalar expressions against hand-derived JavaScript results."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from syncwright.functions import (
    cents,
    decimal_prefix,
    integer_prefix,
    iso_to_utc,
    js_number,
    trim_ws,
    updated_at_or_now,
    utf16_length,
    valid_record_id,
)

NOW = _dt.datetime(2024, 6, 1)


def one(spark, expr, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"t {kind}")
    return df.select(expr(F.col("t")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("\ta b ", "a b"),
        ("　﻿x ", "x"),
        ("  ", ""),
        (None, None),
    ],
)
def test_trim_strips_javascript_white_space(spark, text, expected):
    assert one(spark, trim_ws, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1e3", 1000.0), ("0x10", 16.0), ("0X1f", 31.0), ("0o17", 15.0), ("0b101", 5.0),
        ("-2.5", -2.5), (".5", 0.5), ("1.", 1.0), ("+7", 7.0),
        ("", 0.0), ("12abc", 0.0), ("1d", 0.0), ("inf", 0.0), ("NaN", 0.0), ("-0", 0.0),
        ("-0x10", 0.0), ("0x", 0.0), (None, 0.0),
    ],
)
def test_js_number(spark, text, expected):
    assert one(spark, js_number, text) == expected


def test_js_number_overflow_is_infinite_and_fails_cents(spark):
    assert one(spark, js_number, "1e400") == float("inf")
    assert one(spark, lambda c: cents(js_number(c)), "1e400") is None


@pytest.mark.parametrize(
    "text, expected", [("12abc", 12.0), ("1.9", 1.0), ("-5x", -5.0), ("abc", None), ("", None)]
)
def test_integer_prefix(spark, text, expected):
    assert one(spark, integer_prefix, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("12.5e1kg", 125.0), ("3.5kg", 3.5), ("1e", 1.0), ("abc", None), ("0x10", 0.0)],
)
def test_decimal_prefix(spark, text, expected):
    assert one(spark, decimal_prefix, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("12", 12), ("+12", 12), ("00012", 12), ("2147483647", 2147483647), ("2147483648", None),
     ("0", None), ("-3", None), ("12.0", None), ("1e3", None), ("", None), (None, None)],
)
def test_valid_record_id(spark, text, expected):
    assert one(spark, valid_record_id, text) == expected


@pytest.mark.parametrize(
    "value, expected",
    [(1.005, Decimal("1.01")), (10.5, Decimal("10.50")), (99999999.994, Decimal("99999999.99")),
     (99999999.995, None), (-99999999.995, None)],
)
def test_cents_round_half_up_and_overflow(spark, value, expected):
    assert one(spark, cents, value, "double") == expected


def test_utf16_length_counts_surrogate_pairs(spark):
    assert one(spark, utf16_length, "\U0001F600" * 128) == 256
    assert one(spark, utf16_length, "abc") == 3


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01T10:00:00+02:00", _dt.datetime(2024, 1, 1, 8, 0)),
        ("2024-01-01T00:00:07.179575Z", _dt.datetime(2024, 1, 1, 0, 0, 7, 179000)),
        ("2024-07-19T06:30:44", _dt.datetime(2024, 7, 19, 6, 30, 44)),
        ("2024-01-01T00:30:00-05:00", _dt.datetime(2024, 1, 1, 5, 30)),
        ("2024-02-30T10:00:00Z", None),
        ("31/02/2024", None),
        ("garbage", None),
    ],
)
def test_iso_to_utc(spark, text, expected):
    assert one(spark, iso_to_utc, text) == expected


def test_updated_at_or_now(spark):
    assert one(spark, lambda c: updated_at_or_now(c, NOW), None) == NOW
    assert one(spark, lambda c: updated_at_or_now(c, NOW), "") == NOW
    assert one(spark, lambda c: updated_at_or_now(c, NOW), " ") is None


def test_iso_to_utc_refuses_a_line_feed_at_the_end(spark):
    assert one(spark, iso_to_utc, "2024-01-01T00:00:00Z\n") is None


def test_iso_to_utc_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, iso_to_utc, "2024-01-01T10:00:00Z") == _dt.datetime(2024, 1, 1, 10, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
