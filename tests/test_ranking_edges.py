"""Ordering rules of the ranked reports: null totals, ties and half-away-from-zero rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockyard.plans import retail_reports as rr
from stockyard.plans import supply_chain as sc
from stockyard.schemas import PRODUCTS, PURCHASE_ORDERS, RETAIL_RAW, SUPPLIERS


def test_top_products_by_quantity_null_first_and_name_ties(spark):
    # made-up products and orders for the test
    products = spark.createDataFrame(
        [(1, "b", "x", Decimal(1)), (2, "a", "x", Decimal(1)), (3, None, "x", Decimal(1)),
         (4, "z", "x", Decimal(1)), (5, "c", "x", Decimal(1)), (6, "d", "x", Decimal(1))], PRODUCTS)
    day = dt.date(2021, 1, 1)
    orders = spark.createDataFrame(
        [(1, 1, 1, 5, day), (2, 2, 1, 5, day), (3, 3, 1, 5, day), (4, 4, 1, None, day),
         (5, 5, 1, 7, day), (6, 6, 1, 1, day)], PURCHASE_ORDERS)
    got = [tuple(r) for r in sc.top_products_by_quantity(products, orders).collect()]
    assert got == [("z", None), ("c", 7), ("a", 5), ("b", 5), (None, 5)]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(9, 4), (-9, 4), (1, 3), (2, 3), (5, 0)], "t long, n long")
    got = [r[0] for r in df.select(sc.round_half_up_ratio("t", "n", 1)).collect()]
    assert got == [2.3, -2.3, 0.3, 0.7, None]


def test_top_revenue_ties_by_code(spark):
    rows = [(i, "1", code, "d", 1, "1/1/2020 10:00", 2.0, 1.0, "X") for i, code in
            enumerate(["B", "A", "C", "A"])]
    raw = spark.createDataFrame(rows, RETAIL_RAW)
    got = [tuple(r) for r in rr.top_products_by_revenue(raw, k=2).collect()]
    assert got == [(1, "A", 4.0, 2), (2, "B", 2.0, 1)]


def test_rank_by_year_ties_by_supplier_id(spark):
    products = spark.createDataFrame([(1, "p", "c", Decimal(10))], PRODUCTS)
    suppliers = spark.createDataFrame([(i, f"s{i}") for i in range(1, 15)], SUPPLIERS)
    day = dt.date(2022, 5, 1)
    orders = spark.createDataFrame([(i, 1, i, 3, day) for i in range(1, 15)], PURCHASE_ORDERS)
    got = sc.supplier_value_rank_by_year(orders, products, suppliers, salt_buckets=4).orderBy("rank").collect()
    assert [(r["rank"], r["supplier_id"]) for r in got] == [(i, i) for i in range(1, 11)]
    assert {r["total_value"] for r in got} == {Decimal("30.00")}


def test_yoy_exactly_twenty_percent_stays_out(spark):
    products = spark.createDataFrame([(1, "p", "c", Decimal(1))], PRODUCTS)
    suppliers = spark.createDataFrame([(1, "s"), (2, "t")], SUPPLIERS)
    orders = spark.createDataFrame(
        [(1, 1, 1, 100, dt.date(2020, 1, 1)), (2, 1, 1, 120, dt.date(2021, 1, 1)),
         (3, 1, 2, 100, dt.date(2020, 1, 1)), (4, 1, 2, 121, dt.date(2021, 1, 1)),
         (5, 1, 2, 0, dt.date(2022, 1, 1)), (6, 1, 2, 50, dt.date(2023, 1, 1))], PURCHASE_ORDERS)
    got = sorted(tuple(r) for r in sc.supplier_yoy_change(orders, products, suppliers).collect())
    assert got == [(2, Decimal("0.00"), Decimal("121.00"), Decimal("-121.00"), -100.0),
                   (2, Decimal("121.00"), Decimal("100.00"), Decimal("21.00"), 21.0)]
