"""Dense keys and lag over sorted ranges: exact 1..N and unaffected by partitioning or hot keys."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockyard.operators.ordering import dense_key, lag_in_key


def test_dense_key_with_a_hot_group_of_copies(spark):
    rows = [("a", 1)] * 3000 + [("b", i) for i in range(1000)] + [(None, 5)] * 10
    df = spark.createDataFrame(rows, "s string, v long").repartition(7)
    keyed = dense_key(df, "k", ["s", "v"], start_after=100, num_ranges=16)
    got = keyed.collect()
    assert sorted(r["k"] for r in got) == list(range(101, 101 + len(rows)))
    order = sorted(got, key=lambda r: r["k"])
    assert [(r["s"], r["v"]) for r in order] == sorted(rows, key=lambda t: (t[0] is not None, t[0] or "", t[1]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 1000)), min_size=1, max_size=60),
       st.integers(1, 6))
def test_lag_in_key_equals_window(spark, rows, parts):
    rows = [(k, seq * 100 + i, seq) for i, (k, seq) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k long, seq long, v long").repartition(parts)
    got = lag_in_key(df, ["k"], "seq", ["v"], num_ranges=parts + 1)
    expected = df.select("k", "seq", "v", F.lag("v").over(Window.partitionBy("k").orderBy("seq")).alias("prev_v"))
    assert sorted(tuple(r) for r in got.select("k", "seq", "v", "prev_v").collect()) == sorted(
        tuple(r) for r in expected.collect())


def test_lag_with_one_hot_key_spread_over_ranges(spark):
    rows = [(1, i, i * 2) for i in range(5000)] + [(2, i, i) for i in range(10)]
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    got = {(r["k"], r["seq"]): (r["prev_v"], r["prev_exists"]) for r in
           lag_in_key(df, ["k"], "seq", ["v"], num_ranges=12).collect()}
    assert got[(1, 0)] == (None, False)
    assert all(got[(1, i)] == ((i - 1) * 2, True) for i in range(1, 5000))
    assert got[(2, 0)] == (None, False) and got[(2, 9)] == (8, True)


def test_lookup_join_splits_hot_keys(spark):
    from stockyard.operators.joins import hot_keys, lookup_join
    facts = spark.createDataFrame([(1, i) for i in range(3000)] + [(k, k) for k in range(2, 2000)]
                                  + [(None, 0)], "k long, v long")
    dims = spark.createDataFrame([(k, f"d{k}") for k in range(1, 1500)], "k long, name string")
    assert hot_keys(facts, "k", 32) == [1]
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = sorted(map(tuple, lookup_join(facts, dims, "k", how, max_hot=32).collect()), key=repr)
        expected = sorted(map(tuple, facts.join(dims, "k", how).collect()), key=repr)
        assert got == expected, how
