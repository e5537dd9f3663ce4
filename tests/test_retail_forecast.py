"""Demand forecasts against medians computed in plain Python, on sales made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from stockyard.plans.retail_forecast import demand_forecast


def test_forecast_is_the_median_of_thirteen_spans(spark):
    rnd, last = random.Random(3), dt.date(2011, 12, 9)
    lines = [("1", "a", -5, last), ("C1", "b", 9, last), ("2", "once", 4, last)]
    for _ in range(900):
        lines.append((rnd.choice(["7", "C7", None]), rnd.choice("abc"), rnd.randrange(-2, 30), last - dt.timedelta(rnd.randrange(420))))
    text = [(no, code, n, f"{day.month}/{day.day}/{day.year} 23:59") for no, code, n, day in lines] + [("3", "undated", 2, None)]
    found = {r[0]: (r[1], r[2]) for r in demand_forecast(spark.createDataFrame(
        text, "InvoiceNo string, StockCode string, Quantity int, InvoiceDate string")).collect()}

    def units(code, span):
        return sum(n for no, c, n, day in lines
                   if c == code and n > 0 and not (no or "").startswith("C") and (last - day).days // 28 == span)

    codes = ["a", "b", "c", "once", "undated"]
    assert found == {c: (statistics.median(units(c, s) for s in range(1, 14)), statistics.median(units(c, s) for s in range(13)))
                     for c in codes}
    assert found["a"][0] > 0
