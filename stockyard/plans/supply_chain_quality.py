"""Loading the supply-chain model into the catalog and checking its keys and references.

The model declares a primary key on the first column of each table and four references; the
tables are loaded as given and the problems are reported, not removed, so the reports can gate
a load or be inspected afterwards.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators.quality import foreign_key_report, mark_missing_parents, primary_key_report
from stockyard.schemas import SHIPMENT_HISTORY, SUPPLY_CHAIN_KEYS, SUPPLY_CHAIN_REFERENCES
from stockyard.session import new_database
from stockyard.sources.catalog import create_empty_table, qualified, write_table
from stockyard.sources.files import load_table


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, tables_dir, name) for name in SUPPLY_CHAIN_KEYS}


def primary_key_problems(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, key values that are null or held by two or more rows."""
    reports = [primary_key_report(tables[t], key, t) for t, key in SUPPLY_CHAIN_KEYS.items()]
    return reduce(DataFrame.unionByName, reports)


def foreign_key_problems(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared reference, non-null child values without a parent and their row counts."""
    reports = [
        foreign_key_report(tables[child], ccol, tables[parent], pcol, f"{child}.{ccol}")
        for child, ccol, parent, pcol in SUPPLY_CHAIN_REFERENCES
    ]
    return reduce(DataFrame.unionByName, reports)


def shared_names(suppliers: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Non-null names held by two or more distinct ids, per table (the by-name reports merge them)."""
    parts = []
    for table, df, id_col, name_col in [
        ("suppliers", suppliers, "supplier_id", "supplier_name"),
        ("products", products, "product_id", "product_name"),
        ("warehouses", warehouses, "warehouse_id", "warehouse_name"),
    ]:
        ids = df.where(F.col(name_col).isNotNull()).select(
            F.col(name_col).alias("name"), F.col(id_col).alias("id")).distinct()
        parts.append(
            ids.groupBy("name").agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") >= 2)
            .select(F.lit(table).alias("table_name"), "name", "ids"))
    return reduce(DataFrame.unionByName, parts)


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, rows with a null or shared key, rows with an orphan reference.

    Key problems come from row counts per key value. Orphans are rows with a reference value that
    has no parent; those values are found first, so the rows are not shuffled by reference. The two
    one-row results per table are combined by a union and a sum, never by a cross join.
    """
    parts = []
    for t, key in SUPPLY_CHAIN_KEYS.items():
        df = tables[t]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        keys = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0))
            .cast("long").alias("key_problems"),
            F.lit(0).cast("long").alias("orphan_references"),
        )
        refs = [(c, tables[p], pc) for child, c, p, pc in SUPPLY_CHAIN_REFERENCES if child == t]
        if refs:
            orphans = mark_missing_parents(df, refs).agg(
                F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("key_problems"),
                F.count_if(F.size("missing") > 0).alias("orphan_references"))
            keys = keys.unionByName(orphans)
        parts.append(keys.agg(
            F.lit(t).alias("table_name"),
            F.sum("rows").cast("long").alias("rows"),
            F.sum("key_problems").cast("long").alias("key_problems"),
            F.sum("orphan_references").cast("long").alias("orphan_references"),
        ))
    return reduce(DataFrame.unionByName, parts)


def load_supply_chain(spark: SparkSession, tables_dir: str, database: str,
                      mode: str = "append") -> DataFrame:
    """Write the six typed tables and an empty ``shipment_history`` to ``database``.

    Returns the load report computed over the stored tables.
    """
    source = _tables(spark, tables_dir)
    # the six writes are independent jobs; run them together
    with ThreadPoolExecutor(max_workers=len(source)) as pool:
        for job in [pool.submit(write_table, df, name, database, mode) for name, df in source.items()]:
            job.result()
    create_empty_table(spark, "shipment_history", SHIPMENT_HISTORY, database)
    stored = {name: spark.table(qualified(name, database)) for name in SUPPLY_CHAIN_KEYS}
    return load_report(stored)


def supply_chain_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six typed tables and an empty ``shipment_history`` to ``database``; reads the
    Parquet tables under ``tables_dir``.
    """
    return load_supply_chain(spark, tables_dir, new_database(spark, "supply_chain"))


def supply_chain_primary_key_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, key values that are null or held by two or more rows; reads the Parquet tables
    under ``tables_dir``.
    """
    return primary_key_problems(_tables(spark, tables_dir))


def supply_chain_foreign_key_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared reference, non-null child values without a parent and their row counts; reads
    the Parquet tables under ``tables_dir``.
    """
    return foreign_key_problems(_tables(spark, tables_dir))


def shared_names_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null names held by two or more distinct ids, per table (the by-name reports merge them);
    reads the Parquet tables under ``tables_dir``.
    """
    t = _tables(spark, tables_dir)
    return shared_names(t["suppliers"], t["products"], t["warehouses"])
