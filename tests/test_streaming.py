"""The change stream: batches across a restart equal the batch result; out-of-order fails."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from stockyard.operators.changes import shipment_history, shipments_after_changes, transit_times_after_changes
from stockyard.schemas import SHIPMENT_CHANGES, SHIPMENTS, TRANSIT_TIMES
from stockyard.streaming.shipment_stream import batch_report, current_tables, start_change_stream

BASE = dt.date(2022, 1, 1)


def _tables(spark):
    # made-up shipments, transit rows and changes for the test
    shipments = spark.createDataFrame([(i, i, 1, BASE) for i in range(1, 6)], SHIPMENTS)
    transit = spark.createDataFrame([(i, BASE, 1) for i in range(1, 6)], TRANSIT_TIMES)
    rows = []
    for seq in range(1, 31):
        sid = seq % 7
        op = "DELETE" if seq % 11 == 0 else "UPDATE"
        day = None if op == "DELETE" else BASE + dt.timedelta(days=seq)
        rows.append((seq, sid, op, day, None if op == "DELETE" else seq % 5, dt.datetime(2022, 6, 1, 0, seq)))
    return shipments, transit, spark.createDataFrame(rows, SHIPMENT_CHANGES)


def _write_chunk(changes, folder, lo, hi):
    changes.where(f"seq >= {lo} AND seq < {hi}").coalesce(1).write.parquet(folder)
    time.sleep(1.1)


def test_stream_with_restart_equals_batch(spark, scratch_dir):
    shipments, transit, changes = _tables(spark)
    src, state, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    _write_chunk(changes, f"{src}/a", 1, 10)
    _write_chunk(changes, f"{src}/b", 10, 18)
    q = start_change_stream(spark, f"{src}/*/*.parquet", state, ckpt, shipments, transit, files_per_batch=1)
    q.awaitTermination()
    _write_chunk(changes, f"{src}/c", 18, 31)
    q = start_change_stream(spark, f"{src}/*/*.parquet", state, ckpt, files_per_batch=1)
    q.awaitTermination()
    q = start_change_stream(spark, f"{src}/*/*.parquet", state, ckpt, files_per_batch=1)
    q.awaitTermination()
    report = sorted(map(tuple, batch_report(spark, state).collect()))
    assert [row[:4] for row in report] == [(0, 1, 9, 9), (1, 10, 17, 8), (2, 18, 30, 13)]
    # without its commit, the last batch counts as unfinished and runs again
    os.remove(f"{ckpt}/commits/2")
    os.remove(f"{ckpt}/commits/.2.crc")
    q = start_change_stream(spark, f"{src}/*/*.parquet", state, ckpt, files_per_batch=1)
    q.awaitTermination()
    assert sorted(map(tuple, batch_report(spark, state).collect())) == report
    assert not os.path.exists(f"{ckpt}/state")  # the starting tables are not copied into a state store
    ships, times, history = current_tables(spark, state)
    assert sorted(map(tuple, history.collect())) == sorted(map(tuple, shipment_history(shipments, changes).collect()))
    assert sorted(map(tuple, ships.collect())) == sorted(map(tuple, shipments_after_changes(shipments, changes).collect()))
    assert sorted(map(tuple, times.collect()), key=repr) == sorted(
        map(tuple, transit_times_after_changes(transit, changes).collect()), key=repr)


def test_out_of_order_batch_fails(spark, scratch_dir):
    shipments, transit, changes = _tables(spark)
    src, state, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    _write_chunk(changes, f"{src}/a", 10, 20)
    _write_chunk(changes, f"{src}/b", 1, 10)
    q = start_change_stream(spark, f"{src}/*/*.parquet", state, ckpt, shipments, transit, files_per_batch=1)
    with pytest.raises(Exception):
        q.awaitTermination()


def test_new_checkpoint_on_an_existing_table_fails(spark, scratch_dir):
    shipments, transit, changes = _tables(spark)
    _write_chunk(changes, f"{scratch_dir}/a", 1, 10)
    start_change_stream(spark, f"{scratch_dir}/a", f"{scratch_dir}/state", f"{scratch_dir}/one", shipments, transit).awaitTermination()
    _write_chunk(changes, f"{scratch_dir}/b", 10, 20)
    with pytest.raises(Exception, match="own checkpoint"):
        start_change_stream(spark, f"{scratch_dir}/b", f"{scratch_dir}/state", f"{scratch_dir}/two").awaitTermination()
