"""Change-log application and audit history: SQL over the tables, and the hand-worked case."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockyard.operators.changes import (
    ignored_changes,
    shipment_history,
    shipments_after_changes,
    transit_times_after_changes,
)
from stockyard.plans import shipment_changes as sc
from stockyard.plans.shipment_changes import apply_change_log
from stockyard.plans.sql import read_sql
from stockyard.schemas import SHIPMENT_CHANGES, SHIPMENTS, TRANSIT_TIMES

from compare import assert_same_rows

QUERIES = {
    "shipments_after_changes": sc.shipments_after_changes_from_tables,
    "transit_times_after_changes": sc.transit_times_after_changes_from_tables,
    "shipment_history_audit": sc.shipment_history_audit_from_tables,
    "ignored_shipment_changes": sc.ignored_shipment_changes_from_tables,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_change_query_matches_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(QUERIES[name](spark, tables), tables, read_sql(name)) > 0


def d(month, day):
    return dt.date(2022, month, day)


@pytest.fixture()
def hand_tables(spark):
    # made-up shipments and changes for the test: repeated updates, an update after a delete,
    # an unknown id and an update to a null date
    shipments = spark.createDataFrame(
        [(1, 1, 1, d(7, 1)), (2, 1, 2, d(7, 1)), (3, 3, 1, d(7, 2)), (4, 4, 1, d(7, 3))], SHIPMENTS)
    transit = spark.createDataFrame(
        [(1, d(7, 1), 1), (2, d(7, 1), 4), (3, d(7, 2), 2), (4, d(7, 3), 2)], TRANSIT_TIMES)
    t = dt.datetime(2022, 9, 1)
    changes = spark.createDataFrame([
        (1, 1, "UPDATE", d(8, 1), 5, t), (2, 1, "UPDATE", d(8, 1), 6, t),
        (3, 2, "DELETE", None, None, t), (4, 2, "UPDATE", d(8, 2), 7, t),
        (5, 99, "UPDATE", d(8, 3), 1, t), (6, 3, "UPDATE", None, None, t),
        (7, 3, "DELETE", None, None, t),
    ], SHIPMENT_CHANGES)
    return shipments, transit, changes


def test_hand_worked_changes(spark, hand_tables):
    shipments, transit, changes = hand_tables
    final = sorted((r["shipment_id"], r["shipment_date"]) for r in shipments_after_changes(shipments, changes).collect())
    assert final == [(1, d(8, 1)), (4, d(7, 3))]
    times = sorted(tuple(r) for r in transit_times_after_changes(transit, changes).collect())
    assert times == [(1, d(8, 1), 6), (2, d(8, 2), 7), (3, None, None), (4, d(7, 3), 2)]
    hist = sorted(tuple(r)[:5] for r in shipment_history(shipments, changes).collect())
    assert hist == [
        (1, 1, "UPDATE", d(7, 1), d(8, 1)), (2, 1, "UPDATE", d(8, 1), d(8, 1)),
        (3, 2, "DELETE", d(7, 1), None), (4, 3, "UPDATE", d(7, 2), None),
        (5, 3, "DELETE", None, None),
    ]
    ignored = sorted(tuple(r) for r in ignored_changes(shipments, changes).collect())
    assert ignored == [(4, 2, "UPDATE", "deleted"), (5, 99, "UPDATE", "unknown")]


def test_history_continues_after_highest_id(spark, hand_tables):
    shipments, _, changes = hand_tables
    from stockyard.session import new_database
    db = new_database(spark, "t")
    sc.append_shipment_history(spark, shipments, changes.where("seq <= 3"), db)
    after = shipments_after_changes(shipments, changes.where("seq <= 3"))
    table = sc.append_shipment_history(spark, after, changes.where("seq > 3"), db)
    assert sorted(r["history_id"] for r in table.collect()) == [1, 2, 3, 4, 5]


def test_the_three_results_are_stored_together(spark, hand_tables, scratch_dir):
    shipments, transit, changes = hand_tables
    stored = apply_change_log(spark, f"{scratch_dir}/table", shipments, transit, changes)
    wanted = (shipments_after_changes(shipments, changes), transit_times_after_changes(transit, changes),
              shipment_history(shipments, changes))
    for got, want in zip(stored, wanted, strict=True):
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert [f for f in os.listdir(f"{scratch_dir}/table") if f.startswith("batch")] == ["batch=0"]


def test_a_failed_write_leaves_no_result(spark, hand_tables, scratch_dir):
    shipments, transit, changes = hand_tables
    broken = transit.withColumn("shipping_time", F.expr("int(raise_error('made up for the test'))"))
    with pytest.raises(Exception, match="made up for the test"):
        apply_change_log(spark, f"{scratch_dir}/table", shipments, broken, changes)
    assert not os.path.exists(f"{scratch_dir}/table/batch=0")


def test_history_of_a_shipment_with_most_changes(spark, monkeypatch):
    # made-up log: shipment 1 has most changes and is spread over ranges, the others are not
    monkeypatch.setattr("stockyard.operators.changes.default_max_hot", lambda changes: 4)
    shipments = spark.createDataFrame([(i, i, 1, d(1, 1)) for i in range(1, 40)], SHIPMENTS)
    log = [(seq, 1 if seq % 3 else 2 + seq % 37, "UPDATE", d(1 + seq % 12, 1), 1, dt.datetime(2022, 9, 1)) for seq in range(300)]
    rows = shipment_history(shipments, spark.createDataFrame(log, SHIPMENT_CHANGES)).orderBy("history_id").collect()
    last = {}
    for (seq, shipment, _, day, _, _), row in zip(log, rows, strict=True):
        assert (row["history_id"], row["shipment_id"], row["old_shipment_date"]) == (seq + 1, shipment, last.get(shipment, d(1, 1)))
        last[shipment] = day
