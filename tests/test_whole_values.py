"""Values are read whole and compared exactly; secrets stay out of logs.

Feed bodies, prices and the key are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest

from stockyard.functions.datetimes import guess_pattern
from stockyard.plans.retail_reports import product_yoy_change


def test_a_date_pattern_must_read_the_whole_column(spark):
    dates = spark.createDataFrame([("1/2/2020",), (None,), ("3/4/2020",)], "d string")
    assert guess_pattern(dates, "d") == "M/d/yyyy"
    with pytest.raises(ValueError):
        guess_pattern(dates.union(spark.createDataFrame([("2020-01-02",)], "d string")), "d")


def test_a_change_of_exactly_the_threshold_stays_out(spark):
    lines = []
    for i in range(100):
        price = round(0.1 + i / 100, 2)
        lines += [(f"A{i}", 5, price, "1/1/2020 8:00")] * 3 + [(f"A{i}", 6, price, "1/1/2021 8:00")] * 3
    lines += [("B", 10, 1.0, "1/1/2020 8:00"), ("B", 13, 1.0, "1/1/2021 8:00"), ("B", None, 1.0, "1/1/2021 8:00")]
    raw = spark.createDataFrame(lines, "StockCode string, Quantity long, UnitPrice double, InvoiceDate string")
    found = product_yoy_change(raw).collect()
    assert [(r["StockCode"], r["year"], r["value_change"]) for r in found] == [("B", 2021, 3.0)]


def test_the_event_log_never_holds_the_key(scratch_dir):
    key = "00112233445566778899aabbccddeeff"
    code = f"""
from pyspark.sql import SparkSession
from stockyard.functions.encryption import decrypt_column, encrypt_column
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.compress", "false")
         .config("spark.eventLog.rolling.enabled", "false").config("spark.eventLog.dir", "file://{scratch_dir}").getOrCreate())
tokens = encrypt_column(spark.range(1).selectExpr("CAST(id AS string) AS v"), "v", "{key}")
assert decrypt_column(tokens, "token", "{key}").first()[0] == "0"
spark.stop()
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code], check=True, cwd=root, timeout=120)
    logs = "".join(open(os.path.join(scratch_dir, f), errors="replace").read() for f in os.listdir(scratch_dir) if not f.endswith(".crc"))
    assert "aes" in logs.lower() and key not in logs.lower()
