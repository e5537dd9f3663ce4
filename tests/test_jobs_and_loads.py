"""Jobs that load tables: hand-worked cases, and SQL over the same tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stockyard.functions.missing import exact_line_value
from stockyard.operators import companions
from stockyard.operators.quality import DataQualityError
from stockyard.plans import order_values, retail_references, retail_reports
from stockyard.plans import supply_chain_constraints
from stockyard.schemas import RETAIL_RAW
from stockyard.sources.files import read_csv_inferred

QUERIES = {
    "order_values_by_sql": order_values.order_values_by_sql_from_tables,
    "retail_bought_together": retail_reports.bought_together_from_tables,
    "retail_product_sales_table_join": retail_references.product_sales_join_from_tables,
    "supply_chain_constrained_load": supply_chain_constraints.constrained_load_from_tables,
}


def _lines(spark, *rows):
    # made-up sales lines: (invoice, code, description, date, price, country)
    return spark.createDataFrame(
        [(i, inv, code, text, 2, day, price, 17850.0, country) for i, (inv, code, text, day, price, country) in enumerate(rows)],
        RETAIL_RAW)


def test_codes_bought_together(spark):
    lines = _lines(spark, *((inv, code, "x", "1/1/2020 8:00", 1.0, "France") for inv, code in [
        ("1", "A"), ("1", "B"), ("1", "B"), ("1", "a"), ("2", "A"), ("2", "B"), ("3", "Z"), ("C4", "A"), ("C4", "Z")]))
    assert sorted(map(tuple, retail_reports.bought_together(lines).collect())) == [
        ("A", 1, "B", 2), ("A", 2, "a", 1), ("B", 1, "A", 2), ("B", 2, "a", 1), ("a", 1, "A", 1), ("a", 2, "B", 1)]
    assert retail_reports.bought_together(lines, top=1).count() == 3


def test_codes_of_a_large_invoice_are_paired_in_blocks(spark, monkeypatch):
    lines = _lines(spark, *((inv, f"{i:02}", "x", "1/1/2020 8:00", 1.0, "France") for inv in "12" for i in range(30 + int(inv))))
    whole = sorted(map(tuple, retail_reports.bought_together(lines, top=50).collect()))
    monkeypatch.setattr(companions, "ITEMS_PER_BLOCK", 4)
    assert sorted(map(tuple, retail_reports.bought_together(lines, top=50).collect())) == whole
    assert len(whole) == 32 * 31 and whole[0] == ("00", 1, "01", 2)


def test_any_price_has_a_value(spark):
    # made-up prices, among them ones that no sales export should hold
    prices = {"a": 0.0000001, "b": 1e12, "c": float("inf"), "d": 0.1, "e": float("nan"), "f": 1e300}
    lines = _lines(spark, *(("1", code, "x", "1/1/2020 8:00", price, "France") for code, price in prices.items()))
    found = {r["StockCode"]: r["v"] for r in lines.select("StockCode", exact_line_value().alias("v")).collect()}
    assert found == {"a": Decimal("2E-7"), "b": 2 * 10 ** 12, "c": None, "d": Decimal("0.2"), "e": None, "f": None}
    assert retail_reports.top_products_by_revenue(lines).count() > 0


def test_csv_types_fit_all_values(spark, scratch_dir):
    # made-up values: whole numbers, one missing, one late text, none at all, too large for a bigint
    text = "a,b,c,d,e\n1,2,3,,1\n-4,NA,x,,99999999999999999999\n"
    with open(f"{scratch_dir}/t.csv", "w") as file:
        file.write(text)
    rows, columns = read_csv_inferred(spark, f"{scratch_dir}/t.csv")
    assert [tuple(r) for r in columns.orderBy("position").collect()] == [
        (1, "a", "bigint", 0), (2, "b", "double", 1), (3, "c", "string", 0), (4, "d", "double", 2), (5, "e", "double", 0)]
    assert [tuple(r) for r in rows.orderBy("c").collect()] == [(1, 2.0, "3", None, 1.0), (-4, None, "x", None, 1e20)]
