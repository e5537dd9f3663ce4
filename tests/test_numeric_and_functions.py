"""Hand-worked cases for the numeric operators and column functions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from stockyard.functions.datetimes import wall_clock_timestamp
from stockyard.functions.text import float_to_string


def frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, x double")


def xs(df):
    return sorted((r["x"] for r in df.collect()), key=lambda v: (v is None, v))


def test_float_to_string_is_plain(spark):
    values = [17850.0, 12345678.0, 1e16, 1e-5, 1.5e-4, 0.1, 123.456, -3.0, 1e7, 1e-4,
              -1.25e-7, 1.5e16, 1e22, 9999999999999998.0, 0.0, 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),), (float("inf"),)], "x double")
    got = [r["s"] for r in df.select(float_to_string("x").alias("s")).collect()]
    assert got == [str(v) if abs(v) < 1e16 else f"{Decimal(str(v)):f}.0" for v in values] + ["nan", "nan", "inf"]


def test_wall_clock_time(spark):
    df = spark.createDataFrame([("2020-01-01T10:00:00+02:00",), ("2020-01-01T10:00:00Z",), (None,)], "s string")
    got = [r["t"] for r in df.select(wall_clock_timestamp("s").alias("t")).collect()]
    assert got == [dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 1, 10), None]
    bad = spark.createDataFrame([("12/1/2010 8:26",)], "s string")
    with pytest.raises(Exception):
        bad.select(wall_clock_timestamp("s")).collect()


def test_bad_date_fails_without_ansi_mode(spark):
    from stockyard.functions.datetimes import parse_timestamp
    bad = spark.createDataFrame([("12/1/2010 8:26",), ("not a date",)], "s string")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            bad.select(parse_timestamp("s", "M/d/yyyy H:mm")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    good = spark.createDataFrame([("12/1/2010 8:26",), (None,)], "s string")
    assert [r[0] for r in good.select(parse_timestamp("s", "M/d/yyyy H:mm")).collect()] == [
        dt.datetime(2010, 12, 1, 8, 26), None]
