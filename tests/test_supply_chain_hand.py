"""The supply-chain reports on small hand-worked tables, and the summary view."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockyard.plans import supply_chain as sc
from stockyard.schemas import PRODUCTS, PURCHASE_ORDERS, SHIPMENTS, SUPPLIERS, TRANSIT_TIMES, WAREHOUSES
from stockyard.session import new_database
from stockyard.sources.catalog import write_table


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture()
def t(spark):
    # small made-up tables for the test, with names shared across ids and an idle supplier
    return {
        "suppliers": spark.createDataFrame([(1, "Acme"), (2, "Acme"), (3, "Bolt"), (4, "Idle")], SUPPLIERS),
        "products": spark.createDataFrame([(1, "nut", "hardware", Decimal(10)), (2, "nut", "food", Decimal(20)),
                                           (3, "gear", "hardware", Decimal(50))], PRODUCTS),
        "warehouses": spark.createDataFrame([(1, "North"), (2, "South"), (3, "Empty")], WAREHOUSES),
        "orders": spark.createDataFrame([
            (1, 1, 1, 10, d("2020-03-01")), (2, 1, 1, 12, d("2021-03-01")), (3, 2, 1, 3, d("2022-03-01")),
            (4, 3, 2, 2, d("2020-05-01")), (5, 3, 2, 9, d("2022-05-01")), (6, 2, 3, 5, d("2022-06-01"))],
            PURCHASE_ORDERS),
        "shipments": spark.createDataFrame([
            (1, 1, 1, d("2022-07-01")), (2, 1, 2, d("2022-07-01")), (3, 3, 1, d("2022-07-02")),
            (4, 4, 1, d("2022-07-03"))], SHIPMENTS),
        "time": spark.createDataFrame([
            (1, d("2022-07-01"), 1), (2, d("2022-07-01"), 4), (3, d("2022-07-02"), 2),
            (4, d("2022-07-03"), 2)], TRANSIT_TIMES),
    }


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports(t):
    assert rows(sc.quantity_shipped_by_category(t["products"], t["orders"], t["shipments"])) == [
        ("food", 3), ("hardware", 22)]
    assert [tuple(r) for r in sc.warehouse_shipping_time(t["warehouses"], t["shipments"], t["time"]).collect()] == [
        ("North", 2.3), ("South", 2.5)]
    assert rows(sc.value_by_supplier(t["suppliers"], t["orders"], t["products"])) == [
        ("Acme", Decimal("830.00")), ("Bolt", Decimal("100.00"))]
    assert [tuple(r) for r in sc.top_products_by_quantity(t["products"], t["orders"]).collect()] == [
        ("nut", 30), ("gear", 11)]
    assert rows(sc.value_by_category(t["products"], t["orders"])) == [
        ("food", Decimal("160.00")), ("hardware", Decimal("770.00"))]
    assert rows(sc.product_shipment_summary(t["shipments"], t["orders"], t["products"], t["time"])) == [
        (1, "nut", 2, 20, 2.5), (2, "nut", 1, 3, 2.0), (3, "gear", 1, 2, 2.0)]
    assert rows(sc.supplier_yoy_change(t["orders"], t["products"], t["suppliers"])) == [
        (1, Decimal("60.00"), Decimal("120.00"), Decimal("-60.00"), -50.0)]


def test_summary_view_shows_later_writes(spark, t):
    db = new_database(spark, "t")
    for name, df in [("shipments", t["shipments"]), ("purchase_orders", t["orders"]),
                     ("products", t["products"]), ("transit_times", t["time"])]:
        write_table(df, name, db)
    view = sc.publish_product_shipment_summary(spark, db)
    assert view.count() == 3
    write_table(spark.createDataFrame([(5, 6, 1, d("2022-08-01"))], SHIPMENTS), "shipments", db)
    write_table(spark.createDataFrame([(5, d("2022-08-01"), 3)], TRANSIT_TIMES), "transit_times", db)
    after = {r["product_id"]: r["total_shipments"] for r in spark.table(f"{db}.shipment_product_summary").collect()}
    assert after[2] == 2
