"""The retail reports on a small table made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from stockyard.plans import retail_reports as rr

NAN = float("nan")
LINES = [  # a repeated line, a cancellation, a NaN price, a missing quantity, and an unknown customer and country
    ("1", "A", 2, "1/5/2011 9:00", 1.5, "10", "UK"),
    ("1", "B", 1, "1/5/2011 9:00", 4.0, "10", "UK"),
    ("1", "A", 2, "1/5/2011 9:00", 1.5, "10", "UK"),
    ("C2", "A", -1, "1/6/2011 10:00", 1.5, "10", "UK"),
    ("3", "B", 5, "2/1/2011 8:30", NAN, "11", "France"),
    ("3", "C", None, "2/1/2011 8:30", 2.0, "11", "France"),
    ("4", "C", 3, "2/1/2011 8:45", 2.0, None, None),
    ("5", "C", 1, "3/31/2011 23:59", 2.0, "10", "UK"),
]
SCHEMA = ("InvoiceNo string, StockCode string, Quantity int, InvoiceDate string, UnitPrice double, "
          "CustomerID string, Country string")


def at(month, day, hour=None, minute=0):
    return dt.date(2011, month, day) if hour is None else dt.datetime(2011, month, day, hour, minute)


EXPECTED = {
    rr.revenue_by_country_month: [
        ("UK", at(1, 1), 8.5, 4, 2), ("France", at(2, 1), None, 2, 1), (None, at(2, 1), 6.0, 1, 1), ("UK", at(3, 1), 2.0, 1, 1)],
    rr.customer_summary: [
        ("10", 3, 5, 10.5, at(1, 5, 9), at(3, 31, 23, 59)), ("11", 1, 2, None, at(2, 1, 8, 30), at(2, 1, 8, 30))],
    rr.invoice_totals: [
        ("1", 3, 5, 10.0, at(1, 5, 9), False), ("C2", 1, -1, -1.5, at(1, 6, 10), True), ("3", 2, 5, None, at(2, 1, 8, 30), False),
        ("4", 1, 3, 6.0, at(2, 1, 8, 45), False), ("5", 1, 1, 2.0, at(3, 31, 23, 59), False)],
    rr.daily_sales: [(at(1, 5), 10.0, 1, 1), (at(1, 6), -1.5, 1, 1), (at(2, 1), 6.0, 2, 1), (at(3, 31), 2.0, 1, 1)],
    rr.cancellations_by_product: [("A", 1, 1, 3, 1 / 3)],
    rr.cancellations_by_country: [("UK", 5, 1, -1.5, 0.2), ("France", 2, 0, None, 0.0), (None, 1, 0, None, 0.0)],
    rr.monthly_cohorts: [(at(1, 1), 0, 1), (at(1, 1), 2, 1), (at(2, 1), 0, 1)],
    rr.customer_rfm: [("10", 0, 3, 10.5), ("11", 58, 1, None)],
    rr.invoice_size_distribution: [(3, 1, 10.0), (2, 1, None), (1, 3, 6.5 / 3)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_by_hand(spark, report):
    def rounded(rows):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows), key=repr)

    assert rounded(report(spark.createDataFrame(LINES, SCHEMA)).collect()) == rounded(EXPECTED[report])


def test_equal_revenues_rank_by_code(spark):
    lines = [(str(i), code, 1, "1/5/2011 9:00", price, None, None) for i, (code, price) in enumerate(
        [("b", 2.0), ("a", 2.0), ("c", 3.0), ("d", NAN)])]
    rows = rr.top_products_by_revenue(spark.createDataFrame(lines, SCHEMA), 2).collect()
    assert [tuple(r) for r in rows] == [(1, "c", 3.0, 1), (2, "a", 2.0, 1)]
