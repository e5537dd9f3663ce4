"""The retail export job: cleaned lines, keyed tables, reruns, modes and gates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockyard.operators.quality import DataQualityError, require_no_duplicates, require_no_missing
from stockyard.plans import retail_job as rj
from stockyard.session import new_database
from stockyard.sources.catalog import TableExistsError

JOB_OUTPUTS = {
    "retail_etl": rj.retail_etl_from_tables,
    "retail_products_table": rj.retail_products_table_from_tables,
    "retail_customers_table": rj.retail_customers_table_from_tables,
    "retail_sales_table": rj.retail_sales_table_from_tables,
    "retail_etl_positional": rj.retail_etl_positional_from_tables,
    "retail_etl_rerun": rj.retail_etl_rerun_from_tables,
}


# Made-up export lines for the test, with a repeat, a missing description and an NA country.
LINES = [
    (0, "1001", "A1", "MUG, BLUE", 6, "12/1/2010 8:26", 2.55, 17850.0, "France"),
    (1, "1001", "A1", "MUG, BLUE", 6, "12/1/2010 8:26", 2.55, 17850.0, "France"),
    (2, "1002", "B2", None, 1, "12/1/2010 9:00", 1.00, 17850.0, "France"),
    (3, "1003", "A1", "MUG, BLUE", 2, "12/2/2010 10:05", 2.95, 17850.0, "Spain"),
    (4, "1004", "B2", '7" FRAME', 3, "12/2/2010 11:00", 4.00, None, "Spain"),
    (5, "C1005", "B2", '7" FRAME', -1, "12/13/2010 12:30", 4.00, 12345678.0, "Spain"),
    (6, "1006", "B2", "PLATE", 1, "12/14/2010 7:00", 4.00, 13000.0, "NA"),
]


@pytest.fixture()
def lines(spark):
    from stockyard.schemas import RETAIL_RAW
    return spark.createDataFrame(LINES, RETAIL_RAW)


def test_hand_worked_clean_dedupes(spark, lines):
    db = new_database(spark, "t")
    result = rj.run_retail_job(spark, lines, db)
    assert result.clean.count() == 3
    shape = result.shape.first()
    assert (shape["rows"], shape["columns"]) == (3, 8)
    assert spark.table(f"{db}.sales_transactions").count() == 3
    assert spark.table(f"{db}.products").count() == 3
    customers = sorted(r["CustomerID"] for r in spark.table(f"{db}.customers").collect())
    assert customers == ["12345678.0", "17850.0", "17850.0"]
    first = result.clean.where(F.col("InvoiceNo") == "1001").first()
    assert str(first["InvoiceDate"]) == "2010-12-01 08:26:00"
    assert spark.table(f"{db}.raw_online_retail").count() == 7


def test_hand_worked_positional_keeps_repeats(spark, lines):
    db = new_database(spark, "t")
    result = rj.run_retail_job(spark, lines, db, position_col="index")
    assert sorted(r["index"] for r in result.clean.collect()) == [0, 1, 3, 5]
    shape = result.shape.first()
    assert (shape["rows"], shape["columns"]) == (4, 9)
    assert spark.table(f"{db}.sales_transactions").count() == 4
    assert spark.table(f"{db}.products").count() == 3


def test_keys_dense_after_rerun_and_replace(spark, lines):
    db = new_database(spark, "t")
    rj.run_retail_job(spark, lines, db)
    rj.run_retail_job(spark, lines, db)
    keys = sorted(r["order_id"] for r in spark.table(f"{db}.sales_transactions").collect())
    assert keys == list(range(1, 7))
    rj.run_retail_job(spark, lines, db, mode="replace")
    keys = sorted(r["product_id"] for r in spark.table(f"{db}.products").collect())
    assert keys == [1, 2, 3]
    with pytest.raises(TableExistsError):
        rj.run_retail_job(spark, lines, db, mode="fail")


def test_keys_do_not_depend_on_partitioning(spark, lines):
    base = rj.keyed_table(lines, "k", ["InvoiceNo", "StockCode"], False, ["InvoiceNo", "StockCode"])
    spread = rj.keyed_table(lines.repartition(5), "k", ["InvoiceNo", "StockCode"], False,
                            ["InvoiceNo", "StockCode"])
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, spread.collect()))


def test_gates_raise(spark, lines):
    with pytest.raises(DataQualityError):
        require_no_missing(lines)
    with pytest.raises(DataQualityError):
        require_no_duplicates(lines.drop("line_no"))


def test_bad_date_fails_the_job(spark):
    from stockyard.schemas import RETAIL_RAW
    bad = spark.createDataFrame(
        [(0, "1", "A", "X", 1, "13/45/2010 99:99", 1.0, 1.0, "F")], RETAIL_RAW)
    with pytest.raises(Exception):
        rj.clean_retail_lines(bad).collect()
