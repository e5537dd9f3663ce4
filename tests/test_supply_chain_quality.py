"""Key and reference reports and the typed load of the supply-chain tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockyard.operators.quality import DataQualityError, require_primary_key, require_references
from stockyard.plans import supply_chain_quality as q
from stockyard.plans.sql import read_sql

from compare import assert_same_rows

QUERIES = {
    "supply_chain_primary_key_report": q.supply_chain_primary_key_report_from_tables,
    "supply_chain_foreign_key_report": q.supply_chain_foreign_key_report_from_tables,
    "shared_names_report": q.shared_names_report_from_tables,
    "supply_chain_load": q.supply_chain_load_from_tables,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_quality_query_matches_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(QUERIES[name](spark, tables), tables, read_sql(name))


def test_reports_list_violations(spark):
    from stockyard.operators.quality import foreign_key_report, primary_key_report
    keys = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    report = {(r["key_value"], r["occurrences"]) for r in primary_key_report(keys, "k").collect()}
    assert report == {(None, 1), (2, 2)}
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "k long")
    orphans = [tuple(r) for r in foreign_key_report(child, "k", keys, "k").collect()]
    assert orphans == [(3, 2)]


def test_foreign_key_report_finds_unknown_ids(spark, sf_mid):
    assert q.supply_chain_foreign_key_report_from_tables(spark, sf_mid).count() > 0


@pytest.mark.parametrize("keys", [[], [5], [-65, -64, -1, 0, 63, 64], [-(2**63), 2**63 - 1]])
@pytest.mark.parametrize("kind", ["long", "string"])
def test_present_and_unique_keys_pass(spark, keys, kind):
    rows = spark.createDataFrame([(k,) for k in keys], "k long").select(F.col("k").cast(kind))
    assert require_primary_key(rows, "k") is rows


@pytest.mark.parametrize("keys", [[1, None], [None], [7, 8, 7], [-1, -1], [63, 64, 63], [2**63 - 1] * 2, [0] * 65])
@pytest.mark.parametrize("kind", ["long", "string"])
def test_null_and_repeated_keys_fail(spark, keys, kind):
    rows = spark.createDataFrame([(k,) for k in keys], "k long").select(F.col("k").cast(kind))
    with pytest.raises(DataQualityError, match="key 'k' is null or repeated: .*key_value"):
        require_primary_key(rows, "k")


def test_gates(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,)], "k long")
    child = spark.createDataFrame([(1,), (3,), (None,)], "k long")
    with pytest.raises(DataQualityError):
        require_primary_key(parent, "k")
    with pytest.raises(DataQualityError):
        require_references(child, "k", parent, "k")
    require_references(child.where("k = 1"), "k", parent, "k")
