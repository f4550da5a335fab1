"""Boundary cases of the column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlens.functions.flights import hhmm_minutes, lag_days_after_month_end, on_time, valid_hhmm
from flightlens.functions.text import decimal_or_null, float_or_null, int32_or_null, is_decimal_text, is_int_text


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_text(spark):
    values = ["7", "+3", "-12", "007", " 7", "7 ", "5.0", "", "-", "NA", None, "99999999999", "1e3"]
    assert one_column(spark, values, is_int_text) == [
        True, True, True, True, False, False, False, False, False, False, None, True, False]
    assert one_column(spark, values, int32_or_null) == [
        7, 3, -12, 7, None, None, None, None, None, None, None, None, None]


def test_decimal_text(spark):
    values = ["-3", "2.5", ".5", "5.", "", "-", "NA", " 1", "1e3", "+0"]
    assert one_column(spark, values, is_decimal_text) == [
        True, True, True, True, False, False, False, False, False, True]
    assert one_column(spark, values, decimal_or_null) == [
        -3.0, 2.5, 0.5, 5.0, None, None, None, None, None, 0.0]


def test_clock_times(spark):
    values = ["0", "59", "60", "2359", "2400", "2401", "2575", "0930", "+930", "NA"]
    assert one_column(spark, values, valid_hhmm) == [
        True, True, False, True, True, False, False, True, False, False]
    assert one_column(spark, ["0", "59", "100", "2400", "930"], hhmm_minutes) == [0, 59, 60, 1440, 570]


def test_on_time_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(10, 5), (10, 6), (30, -20), (-5, 0)], "a int, d int")
    assert [r[0] for r in df.select(on_time(F.col("a"), F.col("d"))).collect()] == [1, 0, 1, 1]


@pytest.mark.parametrize("year,month,loaded,days", [
    ("1990", "1", dt.datetime(1990, 2, 1, 0, 0), 0),
    ("1990", "1", dt.datetime(1990, 1, 31, 23, 59), -1),
    ("1990", "12", dt.datetime(1991, 3, 3, 12, 0), 61),
    ("1992", "2", dt.datetime(1992, 3, 1, 0, 0), 0),
    ("1990", "13", dt.datetime(1991, 3, 3), None),
    ("NA", "1", dt.datetime(1991, 3, 3), None),
])
def test_lag_after_month_end(spark, year, month, loaded, days):
    df = spark.createDataFrame([(year, month, loaded)], "Year string, Month string, loaded_at timestamp_ntz")
    assert df.select(lag_days_after_month_end()).first()[0] == days


def test_floating_point_texts(spark):
    read = {"-3": -3.0, ".5": 0.5, " 7": 7.0, "7\n": 7.0, "1e3": 1000.0, "+2.5E-1f": 0.25, "4.d": 4.0, "Infinity": float("inf"), "0x1.8p1": 3.0}
    assert one_column(spark, list(read), float_or_null) == list(read.values())
    assert one_column(spark, ["", "-", "nan", "1,5", "0x10", "1 2", "e3", "inf"], float_or_null) == [None] * 8
