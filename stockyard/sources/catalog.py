"""Catalog tables: saving frames in append / replace / fail-if-exists mode, views, empty tables.

Tables are stored by the session catalog (Parquet under the warehouse, or whatever the
catalog is configured with), so they live on shared storage and survive the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Write modes of the table sinks and the Spark save modes they map onto.
MODES = {
    "append": "append",
    "replace": "overwrite",
    "fail": "errorifexists",
    "overwrite": "overwrite",
    "errorifexists": "errorifexists",
}


class TableExistsError(RuntimeError):
    """A fail-if-exists write found the table already there; nothing was written."""


def qualified(table: str, database: str | None = None) -> str:
    if database:
        return f"`{database}`.`{table}`"
    return ".".join(f"`{p}`" for p in table.split("."))


def table_exists(spark: SparkSession, table: str, database: str | None = None) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}" if database else table)


def write_table(df: DataFrame, table: str, database: str | None = None,
                mode: str = "append") -> DataFrame:
    """Save ``df`` as a catalog table and pass the same rows on.

    ``mode`` is ``append`` (the default), ``replace`` or ``fail``. A fail-if-exists write raises
    ``TableExistsError`` before writing anything when the table exists.
    """
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; use append, replace or fail")
    spark = df.sparkSession
    if MODES[mode] == "errorifexists" and table_exists(spark, table, database):
        raise TableExistsError(f"table {qualified(table, database)} already exists")
    df.write.mode(MODES[mode]).format("parquet").saveAsTable(qualified(table, database))
    return df


def register_external_table(spark: SparkSession, table: str, path: str, database: str | None = None,
                            source: str = "parquet") -> DataFrame:
    """Name existing files as a catalog table without copying them."""
    name = qualified(table, database)
    if not table_exists(spark, table, database):
        spark.sql(f"CREATE TABLE {name} USING {source} LOCATION '{path}'")
    return spark.table(name)


def max_key(spark: SparkSession, table: str, key: str, database: str | None = None) -> int:
    """Highest value of ``key`` in an existing table, 0 when the table is absent or empty."""
    if not table_exists(spark, table, database):
        return 0
    row = spark.table(qualified(table, database)).agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def create_empty_table(spark: SparkSession, table: str, schema: T.StructType,
                       database: str | None = None) -> DataFrame:
    """Create ``table`` with ``schema`` and no rows, unless it already exists."""
    if not table_exists(spark, table, database):
        spark.createDataFrame([], schema).write.format("parquet").saveAsTable(qualified(table, database))
    return spark.table(qualified(table, database))


def create_view(spark: SparkSession, view: str, query: str, database: str | None = None) -> DataFrame:
    """Publish ``query`` under a name; reads of the view see later writes to its tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(view, database)} AS {query}")
    return spark.table(qualified(view, database))


def sql_select(spark: SparkSession, query: str) -> DataFrame:
    """Run a query over catalog tables; its rows replace the flowing frame."""
    return spark.sql(query)


def sql_statement(spark: SparkSession, statement: str, on_error: str = "raise") -> DataFrame | None:
    """Run a statement (INSERT ... SELECT, CREATE TABLE AS, ALTER TABLE ...).

    Returns its rows when it yields columns. Errors raise unless ``on_error='continue'``.
    """
    try:
        result = spark.sql(statement)
    except Exception:
        if on_error == "continue":
            return None
        raise
    return result if result.columns else None
