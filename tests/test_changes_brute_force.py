"""The change-log operators against applying the changes one at a time in plain Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from stockyard.operators.changes import (
    ignored_changes,
    shipment_history,
    shipments_after_changes,
    transit_times_after_changes,
)
from stockyard.schemas import SHIPMENT_CHANGES, SHIPMENTS, TRANSIT_TIMES

BASE = dt.date(2022, 1, 1)


def simulate(shipments, transit, changes):
    ships = {s[0]: list(s) for s in shipments}
    times = {t[0]: list(t) for t in transit}
    known = set(ships)
    history, ignored = [], []
    for seq, sid, op, date, time, at in sorted(changes):
        if op == "UPDATE" and sid in times:
            times[sid][1], times[sid][2] = date, time
        if sid not in ships:
            ignored.append((seq, sid, op, "unknown" if sid not in known else "deleted"))
            continue
        old = ships[sid][3]
        if op == "UPDATE":
            ships[sid][3] = date
            history.append((len(history) + 1, sid, "UPDATE", old, date, at))
        else:
            del ships[sid]
            history.append((len(history) + 1, sid, "DELETE", old, None, at))
    return ([tuple(v) for v in ships.values()], [tuple(v) for v in times.values()], history, ignored)


change = st.tuples(st.integers(1, 8), st.sampled_from(["UPDATE", "UPDATE", "DELETE"]),
                   st.one_of(st.none(), st.integers(0, 30)))


@settings(max_examples=6, deadline=None)
@given(st.lists(change, min_size=1, max_size=40), st.integers(0, 30))
def test_operators_equal_one_at_a_time(spark, log, hot):
    shipments = [(i, 100 + i, i % 3, BASE + dt.timedelta(days=i)) for i in range(1, 7)]
    transit = [(i, BASE, i) for i in range(1, 9)]
    # a third of the log goes to one hot shipment
    log = log + [(2, "UPDATE", d) for d in range(hot)]
    changes = [(seq + 1, sid, op, None if op == "DELETE" or day is None else BASE + dt.timedelta(days=day),
                None if op == "DELETE" else day, dt.datetime(2022, 3, 1) + dt.timedelta(minutes=seq))
               for seq, (sid, op, day) in enumerate(log)]
    s_df = spark.createDataFrame(shipments, SHIPMENTS)
    t_df = spark.createDataFrame(transit, TRANSIT_TIMES)
    c_df = spark.createDataFrame(changes, SHIPMENT_CHANGES).repartition(3)
    ships, times, history, ignored = simulate(shipments, transit, changes)
    key = repr
    assert sorted(map(tuple, shipments_after_changes(s_df, c_df).collect()), key=key) == sorted(ships, key=key)
    assert sorted(map(tuple, transit_times_after_changes(t_df, c_df).collect()), key=key) == sorted(times, key=key)
    assert sorted(map(tuple, shipment_history(s_df, c_df).collect()), key=key) == sorted(history, key=key)
    assert sorted(map(tuple, ignored_changes(s_df, c_df).collect()), key=key) == sorted(ignored, key=key)
