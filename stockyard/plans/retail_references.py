"""One product row per stock code, so that sales can refer to products.

The products table has a row for each description and price a code was sold under. The row found on
most sales lines stands for the code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators.joins import lookup_join
from stockyard.operators.quality import require_primary_key, require_references
from stockyard.plans.retail_job import run_retail_job
from stockyard.session import new_database
from stockyard.sources.catalog import qualified, write_table
from stockyard.sources.files import load_table


def main_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per StockCode, the product row on most ``lines``; of equals, that with the lowest product_id."""
    columns = ["StockCode", "Description", "UnitPrice"]
    counted = lines.groupBy(*columns).agg(F.count(F.lit(1)).alias("lines")).join(products, columns)
    return counted.groupBy("StockCode").agg(
        F.max_by(F.struct("product_id", "Description", "UnitPrice"), F.struct("lines", -F.col("product_id"))).alias("main")
    ).select("StockCode", "main.*")


def product_sales_join_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the retail job, write the chosen product rows, and join every sale to its code's row."""
    job = run_retail_job(spark, load_table(spark, tables_dir, "retail_raw"), new_database(spark, "retail"))
    products, sales = (spark.table(qualified(t, job.database)) for t in ("products", "sales_transactions"))
    write_table(main_products(job.clean, products), "main_products", job.database)
    chosen = spark.table(qualified("main_products", job.database))
    require_primary_key(chosen, "StockCode")
    require_references(sales, "StockCode", chosen, "StockCode")
    return lookup_join(sales, chosen, "StockCode").select(
        "order_id", "InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID", "product_id", "Description", "UnitPrice")
