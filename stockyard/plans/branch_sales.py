"""Sales that branches send as JSON files and Excel workbooks.

Workbooks name their sheets and order their columns as they like. A JSON file that is not one valid
text of its layout, or has anything but plain values in the sales fields, is set aside whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.datetimes import wall_clock_timestamp
from stockyard.functions.missing import any_missing
from stockyard.operators.cleaning import drop_missing
from stockyard.plans.retail_job import run_retail_job
from stockyard.schemas import RETAIL_FIELDS
from stockyard.session import checkpoint_root, new_database
from stockyard.sources.files import load_table
from stockyard.sources.json_feeds import read_plain_documents
from stockyard.sources.workbooks import read_workbooks


def branch_sales_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the retail job on all files; return the distinct complete records.

    The job's tables go to a fresh database, with the names of rejected files in ``rejected_documents``.
    """
    checkpoint_root(spark)
    records, rejected = read_plain_documents(load_table(spark, tables_dir, "branch_json_docs"))
    typed = drop_missing(records.select(*RETAIL_FIELDS)).withColumn("InvoiceDate", wall_clock_timestamp("InvoiceDate"))
    rows = read_workbooks(load_table(spark, tables_dir, "branch_workbooks")).select(*RETAIL_FIELDS)
    return run_retail_job(spark, typed.unionByName(rows), new_database(spark, "branches"), raw_copy=False,
                          rejected=rejected, records=True).clean


def file_report(files: DataFrame, records: DataFrame, rejected: DataFrame, source: str) -> DataFrame:
    """Per row of ``files`` (file_id, file_name): its status, records and complete records."""
    counts = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~any_missing(records, RETAIL_FIELDS)).alias("complete_records"))
    status = rejected.select("file_id", F.lit("rejected").alias("status")).distinct()
    return files.join(counts, "file_id", "left").join(status, "file_id", "left").select(
        F.lit(source).alias("source"), "file_id", "file_name", F.coalesce("status", F.lit("loaded")).alias("status"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "complete_records")))


def branch_file_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each file was loaded or rejected, and how many of its records have all fields."""
    checkpoint_root(spark)
    docs = load_table(spark, tables_dir, "branch_json_docs")
    records, rejected = (df.withColumnRenamed("doc_id", "file_id") for df in read_plain_documents(docs))
    books = load_table(spark, tables_dir, "branch_workbooks")
    rows = read_workbooks(books).withColumnRenamed("workbook_id", "file_id")
    return file_report(docs.select(F.col("doc_id").alias("file_id"), "file_name"), records, rejected, "json").unionByName(
        file_report(books.select(F.col("workbook_id").alias("file_id"), "file_name"), rows, rejected.limit(0), "workbook"))
