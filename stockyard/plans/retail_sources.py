"""Entry points that read the retail inputs in their delivered formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.datetimes import wall_clock_timestamp
from stockyard.sources.files import load_table
from stockyard.sources.json_feeds import bad_documents, read_json_documents
from stockyard.sources.workbooks import read_workbooks


def read_retail_json_docs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales record of every valid feed document."""
    return read_json_documents(load_table(spark, tables_dir, "retail_json_docs"))


def retail_json_bad_docs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed documents to quarantine: their body is not valid JSON of their layout."""
    return bad_documents(load_table(spark, tables_dir, "retail_json_docs"))


def invoice_wall_clock_time(records: DataFrame) -> DataFrame:
    """Offset-bearing invoice times as the wall-clock timestamps written before the offset."""
    dated = records.where(F.col("InvoiceDate").isNotNull())
    return dated.select("doc_id", "record", F.col("InvoiceDate").alias("invoice_date"),
                        wall_clock_timestamp(F.col("InvoiceDate")).alias("local_time"))


def invoice_wall_clock_time_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset-bearing invoice times as the wall-clock timestamps written before the offset; reads
    the Parquet tables under ``tables_dir``.
    """
    return invoice_wall_clock_time(read_retail_json_docs_from_tables(spark, tables_dir))


def read_retail_workbooks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of each workbook's first worksheet."""
    return read_workbooks(load_table(spark, tables_dir, "retail_workbooks"))
