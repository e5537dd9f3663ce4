"""The three write modes of a table sink, exercised on a new table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.session import new_database
from stockyard.sources.catalog import TableExistsError, qualified, write_table
from stockyard.sources.files import load_table


def write_modes_round(df: DataFrame, table: str, database: str) -> DataFrame:
    """Create with fail-if-exists, append once, then prove fail-if-exists refuses; return the table.

    Every write passes its input rows on unchanged; the refused write changes nothing.
    """
    spark = df.sparkSession
    passed = write_table(df, table, database, "fail")
    write_table(passed, table, database, "append")
    try:
        write_table(passed, table, database, "fail")
    except TableExistsError:
        pass
    else:
        raise AssertionError("fail-if-exists wrote to an existing table")
    return spark.table(qualified(table, database))


def write_table_modes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create with fail-if-exists, append once, then prove fail-if-exists refuses; return the
    table; reads the Parquet tables under ``tables_dir``.
    """
    suppliers = load_table(spark, tables_dir, "suppliers")
    return write_modes_round(suppliers, "suppliers_copy", new_database(spark, "modes"))
