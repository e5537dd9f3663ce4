"""Loading the supply-chain tables with their references enforced.

Parents load first. A row whose reference has no loaded parent goes to a quarantine table instead, and
so do the rows that refer to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators.quality import mark_missing_parents
from stockyard.schemas import SUPPLY_CHAIN_KEYS, SUPPLY_CHAIN_REFERENCES
from stockyard.session import checkpoint_root, new_database
from stockyard.sources.catalog import qualified, write_table
from stockyard.sources.files import load_table


def load_with_references(spark: SparkSession, source: dict[str, DataFrame], database: str) -> DataFrame:
    """Write each table of ``source`` to ``database``, with broken rows in ``<table>_rejected``.

    Returns one row per rejected row and broken reference: table_name, row_id, column_name,
    missing_id and cause: 'rejected' if the parent was given but rejected itself, else 'unknown'.
    """
    checkpoint_root(spark)
    loaded, reports = {}, []
    for table, key in SUPPLY_CHAIN_KEYS.items():
        rows = source[table]
        references = [(column, loaded[parent], pkey) for child, column, parent, pkey in SUPPLY_CHAIN_REFERENCES if child == table]
        if references:
            marked = mark_missing_parents(rows, references)
            broken = marked.where(F.size("missing") > 0).checkpoint()
            write_table(broken.select(*rows.columns), f"{table}_rejected", database)
            each = broken.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.explode("missing").alias("m"))
            each = each.select("table_name", "row_id", "m.*")
            for child, column, parent, pkey in SUPPLY_CHAIN_REFERENCES:
                if child == table:
                    given = source[parent].select(F.col(pkey).alias("missing_id"), F.lit("rejected").alias("cause")).distinct()
                    reports.append(each.where(F.col("column_name") == column).join(given, "missing_id", "left").select(
                        "table_name", "row_id", "column_name", "missing_id", F.coalesce("cause", F.lit("unknown")).alias("cause")))
            rows = marked.where(F.size("missing") == 0).select(*rows.columns)
        write_table(rows, table, database)
        loaded[table] = spark.table(qualified(table, database))
    return reduce(DataFrame.unionByName, reports)


def constrained_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the six tables into a fresh database and list every broken reference."""
    source = {name: load_table(spark, tables_dir, name) for name in SUPPLY_CHAIN_KEYS}
    return load_with_references(spark, source, new_database(spark, "supply_chain"))
