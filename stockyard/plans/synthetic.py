"""A seeded generator of related supply-chain tables, of any size.

Every value is an integer hash of (row id, column, seed), so the same seed and sizes give the
same rows on any cluster layout, and the tables respect their references by construction: an
order's product and supplier are existing ids, every order ships once from an existing
warehouse on or after its order date, and each shipment has one transit row with
``date_id = shipment_id``. Rows are produced by ``spark.range`` and column expressions, so
generation is spread over ``partitions`` tasks and nothing passes through the driver.

The hash is a small multiply-and-modulo mix kept below 2**31 at every step, so it never
overflows under ANSI arithmetic and is easy to repeat in any SQL engine.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_P = 2_147_483_629  # a prime below 2**31


def _mix(x: Column, salt: int, seed: int) -> Column:
    """A pseudo-random integer in [0, _P) from a non-negative long column."""
    h = (x % F.lit(_P) + F.lit((seed * 7919 + salt * 104_729) % _P)) % F.lit(_P)
    for mult in (48_271, 69_621):
        h = (h * F.lit(mult)) % F.lit(_P)
    return h


def _pick(x: Column, salt: int, seed: int, low: int, high: int) -> Column:
    """A pseudo-random integer in [low, high]."""
    return (F.lit(low) + _mix(x, salt, seed) % F.lit(high - low + 1)).cast("long")


# Word lists for generated names (invented for the generator).
CATEGORY_WORDS = ["hardware", "food", "textile", "paper", "tools", "garden", "toys", "paint"]
NAME_WORDS = ["nut", "bolt", "gear", "rope", "lamp", "cup", "pipe", "tile", "wire", "sack"]
CITY_WORDS = ["North", "South", "East", "West", "Harbor", "Valley", "Ridge", "Lake"]


@dataclass
class SupplyChainTables:
    suppliers: DataFrame
    products: DataFrame
    warehouses: DataFrame
    orders: DataFrame
    shipments: DataFrame
    transit_times: DataFrame


def generate_supply_chain(spark: SparkSession, suppliers: int = 5, products: int = 5,
                          warehouses: int = 5, orders: int = 10, seed: int = 0,
                          end_date: dt.date = dt.date(2024, 1, 1), span_days: int = 30,
                          partitions: int | None = None) -> SupplyChainTables:
    """Six related tables with the given row counts; shipping times 1..7 days."""
    n = partitions or max(1, spark.sparkContext.defaultParallelism)

    def ids(count: int) -> DataFrame:
        return spark.range(1, count + 1, numPartitions=n).withColumnRenamed("id", "k")

    k = F.col("k")

    def words(ws: list[str], salt: int) -> Column:
        return F.element_at(F.array(*[F.lit(w) for w in ws]), _pick(k, salt, seed, 1, len(ws)).cast("int"))

    supplier_df = ids(suppliers).select(
        k.alias("supplier_id"), F.concat(F.lit("Supplier "), _pick(k, 1, seed, 1, 999).cast("string"))
        .alias("supplier_name"))
    product_df = ids(products).select(
        k.alias("product_id"), words(NAME_WORDS, 2).alias("product_name"),
        words(CATEGORY_WORDS, 3).alias("category"),
        _pick(k, 4, seed, 10, 100).cast("decimal(18,2)").alias("unit_price"))
    warehouse_df = ids(warehouses).select(
        k.alias("warehouse_id"), F.concat(words(CITY_WORDS, 5), F.lit(" Warehouse")).alias("warehouse_name"))
    start = end_date - dt.timedelta(days=span_days)
    order_date = F.date_add(F.lit(start), _pick(k, 8, seed, 0, span_days).cast("int"))
    order_df = ids(orders).select(
        k.alias("order_id"), _pick(k, 6, seed, 1, products).alias("product_id"),
        _pick(k, 7, seed, 1, suppliers).alias("supplier_id"),
        _pick(k, 9, seed, 10, 100).cast("int").alias("quantity"), order_date.alias("order_date"))
    lag_days = F.least(F.datediff(F.lit(end_date), F.col("order_date")),
                       _pick(F.col("order_id"), 10, seed, 0, span_days).cast("int"))
    shipment_df = order_df.select(
        F.col("order_id").alias("shipment_id"), "order_id",
        _pick(F.col("order_id"), 11, seed, 1, warehouses).alias("warehouse_id"),
        F.date_add(F.col("order_date"), lag_days.cast("int")).alias("shipment_date"))
    transit_df = shipment_df.select(
        F.col("shipment_id").alias("date_id"), "shipment_date",
        _pick(F.col("shipment_id"), 12, seed, 1, 7).cast("int").alias("shipping_time"))
    return SupplyChainTables(supplier_df, product_df, warehouse_df, order_df, shipment_df, transit_df)
