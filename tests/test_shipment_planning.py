"""Shipments under way and expected arrivals: against plain SQL, and on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from stockyard.plans import shipment_planning as planning
from stockyard.plans.sql import read_sql
from stockyard.schemas import SHIPMENTS, TRANSIT_TIMES

from compare import assert_same_rows


def d(s):
    return dt.date.fromisoformat(s)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_under_way_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(planning.shipments_under_way_by_day_from_tables(spark, tables), tables,
                            read_sql("shipments_under_way_by_day")) > 0


def test_under_way_by_hand(spark):
    shipments = spark.createDataFrame([
        (1, 1, 7, d("2022-05-05")), (2, 1, 7, d("2022-05-08")), (3, 1, 7, d("2022-05-10")), (4, 1, None, d("2022-05-05")),
        (5, 1, 7, None), (6, 1, 7, d("2022-05-05")), (7, 1, 8, d("9999-12-30"))], SHIPMENTS)
    times = spark.createDataFrame([(1, None, 3), (2, None, 1), (3, None, 2), (4, None, 3), (5, None, 3), (6, None, 0),
                                   (7, None, 2_000_000_000)], TRANSIT_TIMES)
    rows = planning.shipments_under_way_by_day(shipments, times).orderBy("warehouse_id", "day").collect()
    # shipment 2 starts on the day after shipment 1 ends, so nothing changes on the 8th
    assert [tuple(r) for r in rows] == [
        (7, d("2022-05-05"), 1), (7, d("2022-05-09"), 0), (7, d("2022-05-10"), 1), (7, d("2022-05-12"), 0), (8, d("9999-12-30"), 1)]
    assert planning.shipments_under_way_by_day(shipments, times.limit(0)).count() == 0


def test_expected_arrivals_by_hand(spark):
    shipments = spark.createDataFrame([
        (1, 1, 7, d("2022-05-05")), (2, 1, 7, d("2022-05-08")), (3, 1, 8, d("2022-05-10")), (4, 1, 7, d("2023-01-01")),
        (5, 1, 9, d("2023-02-01")), (6, 1, None, d("2023-02-01")), (7, 1, 7, None)], SHIPMENTS)
    times = spark.createDataFrame([(1, None, 2), (2, None, 3), (3, None, 9), (4, None, 50)], TRANSIT_TIMES)
    rows = planning.expected_arrivals(shipments, times).orderBy("shipment_id").collect()
    assert [tuple(r) for r in rows] == [(4, 2.5, d("2023-01-04")), (5, 3.0, d("2023-02-04")), (6, 3.0, d("2023-02-04"))]
    assert planning.expected_arrivals(shipments, times.where("date_id = 4")).count() == 0


def test_expected_arrivals_are_close(spark, sf_small):
    found = planning.expected_arrivals_from_tables(spark, sf_small)
    times = {r["date_id"]: r["shipping_time"] for r in spark.read.parquet(f"{sf_small}/transit_times.parquet").collect()}
    known = [(r["predicted_days"], times[r["shipment_id"]]) for r in found.collect() if times.get(r["shipment_id"]) is not None]
    middle = statistics.median(actual for _, actual in known)
    # no worse than hindsight's best single guess by more than a fifth
    assert sum(abs(p - a) for p, a in known) <= 1.2 * sum(abs(middle - a) for _, a in known)
