"""What keeps memory and shuffles small on large tables: file sizes, scan sizes and fewer joins."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockyard.operators import ordering, quality
from stockyard.operators.changes import shipments_after_changes
from stockyard.plans import retail_job
from stockyard.plans.retail_job import store_converted
from stockyard.schemas import SHIPMENT_CHANGES, SHIPMENTS
from stockyard.session import session_setting, shuffle_partitions, store
from stockyard.sources.files import write_csv


def test_csv_export_is_cut_into_files(spark, scratch_dir):
    write_csv(spark.range(0, 25, 1, 1), f"{scratch_dir}/csv", rows_per_file=10)
    assert len(list(Path(f"{scratch_dir}/csv").glob("*.csv"))) == 3
    assert spark.read.csv(f"{scratch_dir}/csv", header=True).count() == 25


def test_rows_are_stored_from_small_pieces_of_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(quality, "SCAN_BYTES", "64k")
    spark.range(0, 200_000, 1, 1).write.parquet(f"{scratch_dir}/rows")
    stored, seen = quality.store_complete(spark.read.parquet(f"{scratch_dir}/rows"))
    assert seen["rows"] == stored.count() == 200_000
    assert stored.rdd.getNumPartitions() > 4


def test_many_repeated_rows_do_not_shuffle_the_others(spark):
    rows = spark.range(500_000).select((F.col("id") % 250_000).alias("n")).union(spark.range(10**6, 10**6 + 1000))
    assert quality.possible_repeats(rows, ["n"]).count() == 500_000


def test_changed_shipments_take_one_join(spark):
    shipments, changes = spark.createDataFrame([], SHIPMENTS), spark.createDataFrame([], SHIPMENT_CHANGES)
    after = shipments_after_changes(shipments, changes, found=changes)
    assert after._jdf.queryExecution().analyzed().toString().count("Join ") == 1


def test_small_pieces_do_not_depend_on_the_shuffle_partitions(spark):
    rows = spark.range(20_000).selectExpr("concat('row ', id) AS text").distinct()
    with (session_setting(spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"),
          session_setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"),
          session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")):
        stored, _ = quality.store_complete(rows)
    assert stored.rdd.getNumPartitions() > 2 * shuffle_partitions(spark)
    assert stored.distinct().count() == 20_000


def test_sorted_ranges_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 50)
    ranged = ordering.ordered_ranges(spark.range(1000).selectExpr("id % 700 AS v"), ["v"])
    assert ranged.select(ordering.RANGE_ID).distinct().count() > 2 * shuffle_partitions(spark)


def test_rows_are_numbered_from_small_files(spark, monkeypatch):
    files = []

    def note(df, **options):
        stored = store(df, **options)
        files.append(len(stored.inputFiles()))
        return stored

    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 50)
    monkeypatch.setattr(ordering, "store", note)
    numbered = ordering.dense_key(spark.range(0, 1000, 1, 1), "k", [F.desc("id")], first=0)
    assert files[0] == 20
    assert numbered.where("k + id = 999").count() == 1000


def test_distinct_rows_of_a_keyed_table_are_found_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def code(n):
        seen.add(1)
        return str(n % 7) if n % 10 else None

    lines = spark.range(0, 100, 1, 1).select(code("id").alias("StockCode"))
    keyed = retail_job.keyed_table(lines, "k", ["StockCode"], True, ["StockCode"], stable_input=True)
    assert [tuple(r) for r in keyed.orderBy("k").collect()] == [(1, None), *((i + 2, str(i)) for i in range(7))]
    assert seen.value == 100


def test_neighbouring_rows_share_a_tie_breaker(spark):
    rows = spark.range(0, 5000, 1, 1).select("id", F.lit("same").alias("v"))
    assert rows.select(ordering.tie_breaker()).distinct().count() == 5
    keyed = ordering.dense_key(rows, "k", ["v"], first=0, num_ranges=4)
    assert keyed.where("k = id").count() == 5000
    assert ordering.ordered_ranges(rows, ["v"], 4).select(ordering.RANGE_ID).distinct().count() > 1


def test_numbered_keys_are_checked_by_blocks(spark, monkeypatch):
    def by_key(*_):
        raise AssertionError("every key was grouped")

    monkeypatch.setattr(quality, "primary_key_report", by_key)
    quality.require_primary_key(spark.range(-1000, 1000), "id")


def test_lines_are_converted_once_and_compared_as_written(spark):
    line = ("1", "A", "x", 2, "1/1/2020 8:00", 1.5, 17850.0, "France")
    types = "InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate string, UnitPrice double, CustomerID double, Country string"
    lines = spark.createDataFrame([line, (*line[:4], "01/1/2020 8:00", *line[5:])], types)
    stored, seen = store_converted(lines)
    assert seen["rows"] == 2
    assert {(r.InvoiceDate, r.CustomerID) for r in stored.collect()} == {(datetime(2020, 1, 1, 8), "17850.0")}
    assert "totimestamp" not in stored._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "")
    with pytest.raises(quality.DataQualityError, match="repeated rows"):
        store_converted(lines.union(lines))
