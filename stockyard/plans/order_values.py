"""A table of order values, built and read by SQL statements that run as steps of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.plans.steps import run_steps
from stockyard.session import new_database
from stockyard.sources.catalog import register_external_table
from stockyard.sources.files import table_path

_VALUES = """
SELECT o.order_id, o.order_date, CAST(o.quantity * p.unit_price AS DECIMAL(38, 2)) AS order_value
FROM {db}.purchase_orders o LEFT JOIN {db}.products p ON o.product_id = p.product_id
"""

STATEMENTS = [
    "CREATE TABLE {db}.order_values USING parquet AS" + _VALUES + "WHERE o.order_date < DATE '2022-01-01'",
    "INSERT INTO {db}.order_values" + _VALUES + "WHERE o.order_date >= DATE '2022-01-01' OR o.order_date IS NULL",
    "SELECT * FROM {db}.order_values",
    "ALTER TABLE {db}.order_values ADD COLUMNS (note STRING)",
]


def order_values_by_sql_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value of every order at its product's price, null where price or quantity is unknown.

    The stored table ``order_values`` ends with an empty column for notes, which the returned rows,
    selected before, don't have.
    """
    database = new_database(spark, "orders")
    for name in ("purchase_orders", "products"):
        register_external_table(spark, name, table_path(tables_dir, name), database)
    return run_steps(spark, [("sql", {"statement": text.format(db=database)}) for text in STATEMENTS])
