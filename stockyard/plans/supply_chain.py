"""Supply-chain reports over suppliers, products, warehouses, orders, shipments and transit times.

Each report is written as a function of DataFrames and a companion ``*_from_tables(spark,
tables_dir)`` entry point that loads the Parquet tables. Each report keeps its defined
meaning exactly (names merge where a report groups by name, an order counts once per shipment
where a report joins shipments, and so on) but is planned for large tables:

* Fact tables are aggregated down to their join keys *before* joining dimension tables, so a
  hot product or supplier becomes a single pre-aggregated row instead of a skewed join key, and
  the dimension join sees one row per key.
* The date join of the warehouse report, which pairs every shipment with every transit row of
  the same day, is computed from per-day sums and counts instead of materialising the pairs.
* Money is summed as exact decimals; only final shares and percentages become doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.session import new_database
from stockyard.sources.catalog import register_external_table
from stockyard.sources.files import load_table, table_path


def _load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, n) for n in names]


def _money(col: F.Column) -> F.Column:
    return col.cast("decimal(38,2)")


# --- shipped quantity per category ----------------------------------------------------------

def quantity_shipped_by_category(products: DataFrame, orders: DataFrame,
                                 shipments: DataFrame) -> DataFrame:
    """Ordered quantity per category over shipped orders, an order counted once per shipment."""
    legs = shipments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("legs"))
    per_product = (
        orders.select("order_id", "product_id", "quantity")
        .join(legs, "order_id")
        .groupBy("product_id")
        .agg(F.sum(F.col("quantity").cast("long") * F.col("legs")).alias("qty"))
    )
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("qty").cast("long").alias("total_quantity_shipped"))
    )


def quantity_shipped_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered quantity per category over shipped orders, an order counted once per shipment; reads
    the Parquet tables under ``tables_dir``.
    """
    products, orders, shipments = _load(spark, tables_dir, "products", "purchase_orders", "shipments")
    return quantity_shipped_by_category(products, orders, shipments)


# --- mean transit time per warehouse name, joined on the shipment date ------------------------

def round_half_up_ratio(total: str, count: str, digits: int = 1) -> F.Column:
    """``total / count`` rounded to ``digits`` decimals, halves away from zero, computed exactly.

    Integer division on decimal(38,0) avoids the double rounding of a decimal division followed
    by ``round``. Null when ``count`` is 0 or null.
    """
    scale = 10 ** digits
    t = f"CAST(`{total}` AS DECIMAL(38,0))"
    c = f"CAST(`{count}` AS DECIMAL(38,0))"
    q = F.expr(f"(abs({t}) * {2 * scale} + {c}) div ({c} * 2)")
    signed = F.when(F.col(total) < 0, -q).otherwise(q)
    return F.when(F.col(count) > 0, signed.cast("double") / float(scale))


def warehouse_shipping_time(warehouses: DataFrame, shipments: DataFrame,
                            transit_times: DataFrame) -> DataFrame:
    """Mean transit time per warehouse name over all (shipment, transit row) pairs of a date.

    Each shipment pairs with every transit row of its date, from any warehouse. The mean over
    those pairs equals sum(shipments per name and day * day's time total) / sum(shipments * day's
    non-null time count), so only per-day totals are joined.
    """
    per_day = (
        transit_times.where(F.col("shipment_date").isNotNull())
        .groupBy("shipment_date")
        .agg(F.sum("shipping_time").alias("day_total"), F.count("shipping_time").alias("day_n"))
    )
    ships = (
        shipments.where(F.col("shipment_date").isNotNull() & F.col("warehouse_id").isNotNull())
        .groupBy("warehouse_id", "shipment_date")
        .agg(F.count(F.lit(1)).alias("ships"))
        .join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id")
    )
    joined = ships.join(per_day, "shipment_date")
    totals = joined.groupBy("warehouse_name").agg(
        F.sum(F.col("ships").cast("decimal(38,0)") * F.col("day_total")).alias("t"),
        F.sum(F.col("ships") * F.col("day_n")).alias("n"),
    )
    return totals.select(
        "warehouse_name",
        round_half_up_ratio("t", "n", 1).alias("avg_shipping_time"),
    ).orderBy(F.asc_nulls_last("avg_shipping_time"), F.asc_nulls_last("warehouse_name"))


def warehouse_shipping_time_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean transit time per warehouse name over all (shipment, transit row) pairs of a date; reads
    the Parquet tables under ``tables_dir``.
    """
    w, s, t = _load(spark, tables_dir, "warehouses", "shipments", "transit_times")
    return warehouse_shipping_time(w, s, t)


# --- ordered value per supplier name, category ----------------------------------------------

def _quantity_by(orders: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate order quantities to the given keys (map-side combined before any join)."""
    return orders.groupBy(*keys).agg(F.sum("quantity").alias("qty"))


def _value(qty_col: str = "qty") -> F.Column:
    return F.col("unit_price") * F.col(qty_col).cast("decimal(20,0)")


def value_by_supplier(suppliers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Exact ordered value per supplier name (ids sharing a name merge), shipped or not."""
    q = _quantity_by(orders.where(F.col("supplier_id").isNotNull() & F.col("product_id").isNotNull()),
                     "supplier_id", "product_id")
    valued = q.join(products.select("product_id", "unit_price"), "product_id").select(
        "supplier_id", _value().alias("v"))
    per_supplier = valued.groupBy("supplier_id").agg(F.sum("v").alias("v"))
    return (
        per_supplier.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .groupBy("supplier_name")
        .agg(_money(F.sum("v")).alias("total_shipment_value"))
    )


def value_by_supplier_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ordered value per supplier name (ids sharing a name merge), shipped or not; reads the
    Parquet tables under ``tables_dir``.
    """
    s, o, p = _load(spark, tables_dir, "suppliers", "purchase_orders", "products")
    return value_by_supplier(s, o, p)


def value_by_category(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Exact ordered value per category, shipped or not."""
    q = _quantity_by(orders.where(F.col("product_id").isNotNull()), "product_id")
    return (
        q.join(products.select("product_id", "category", "unit_price"), "product_id")
        .groupBy("category")
        .agg(_money(F.sum(_value())).alias("total_shipment_value"))
    )


def value_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ordered value per category, shipped or not; reads the Parquet tables under
    ``tables_dir``.
    """
    p, o = _load(spark, tables_dir, "products", "purchase_orders")
    return value_by_category(p, o)


def category_value_share(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Each category's ordered value and its percentage of all categories' value.

    The grand total is a scalar subquery, so categories never meet in one task.
    """
    per_cat = value_by_category(products, orders).withColumnRenamed(
        "total_shipment_value", "total_value")
    grand = per_cat.agg(F.sum("total_value")).scalar()
    return per_cat.select(
        "category", "total_value",
        (F.col("total_value").cast("double") / grand.cast("double") * 100.0).alias("share_pct"),
    )


def category_value_share_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's ordered value and its percentage of all categories' value; reads the Parquet
    tables under ``tables_dir``.
    """
    p, o = _load(spark, tables_dir, "products", "purchase_orders")
    return category_value_share(p, o)


# --- top products by ordered quantity -------------------------------------------------------

def top_products_by_quantity(products: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with the largest ordered quantity (a null total ranks first)."""
    q = _quantity_by(orders.where(F.col("product_id").isNotNull()), "product_id")
    per_name = (
        q.join(products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.sum("qty").cast("long").alias("total_shipment_quantity"))
    )
    return per_name.orderBy(
        F.desc_nulls_first("total_shipment_quantity"), F.asc_nulls_last("product_name")
    ).limit(k)


def top_products_by_quantity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` product names with the largest ordered quantity (a null total ranks first); reads
    the Parquet tables under ``tables_dir``.
    """
    p, o = _load(spark, tables_dir, "products", "purchase_orders")
    return top_products_by_quantity(p, o)


# --- per-product shipment summary (published as a view) -------------------------------------

def product_shipment_summary(shipments: DataFrame, orders: DataFrame, products: DataFrame,
                             transit_times: DataFrame) -> DataFrame:
    """Per product: shipments, shipped quantity and unrounded mean transit time.

    Shipments join their own transit row (shipment_id = date_id) and their order; the result is
    aggregated per product_id before the products table is joined.
    """
    timed = shipments.select("shipment_id", "order_id").join(
        transit_times.select(F.col("date_id").alias("shipment_id"), "shipping_time"), "shipment_id")
    with_order = timed.join(orders.select("order_id", "product_id", "quantity"), "order_id")
    per_product = with_order.groupBy("product_id").agg(
        F.count("shipment_id").alias("total_shipments"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("shipping_time").alias("t"),
        F.count("shipping_time").alias("n"),
    )
    return per_product.join(products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "total_shipments",
        F.col("total_quantity").cast("long").alias("total_quantity"),
        F.when(F.col("n") > 0, F.col("t").cast("double") / F.col("n")).alias("average_shipping_time"),
    )


# The view's text over catalog tables; ``{db}`` names the database holding them.
PRODUCT_SHIPMENT_SUMMARY_VIEW = """
CREATE OR REPLACE VIEW {db}.shipment_product_summary AS
SELECT p.product_id, p.product_name,
       s.total_shipments,
       CAST(s.total_quantity AS BIGINT) AS total_quantity,
       CASE WHEN s.n > 0 THEN CAST(s.t AS DOUBLE) / s.n END AS average_shipping_time
FROM (
  SELECT o.product_id,
         COUNT(sh.shipment_id) AS total_shipments,
         SUM(o.quantity) AS total_quantity,
         SUM(t.shipping_time) AS t,
         COUNT(t.shipping_time) AS n
  FROM {db}.shipments sh
  JOIN {db}.purchase_orders o ON sh.order_id = o.order_id
  JOIN {db}.transit_times t ON sh.shipment_id = t.date_id
  GROUP BY o.product_id
) s
JOIN {db}.products p ON s.product_id = p.product_id
"""


def publish_product_shipment_summary(spark: SparkSession, database: str) -> DataFrame:
    """Create the view ``{database}.shipment_product_summary`` over the stored tables.

    Being a view, later writes to the tables show through it.
    """
    spark.sql(PRODUCT_SHIPMENT_SUMMARY_VIEW.format(db=f"`{database}`"))
    return spark.table(f"`{database}`.shipment_product_summary")


def product_shipment_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the four tables in a new catalog database and publish the summary view over them."""
    database = new_database(spark, "supply_chain")
    for name in ("shipments", "purchase_orders", "products", "transit_times"):
        register_external_table(spark, name, table_path(tables_dir, name), database)
    return publish_product_shipment_summary(spark, database)


# --- yearly value per supplier and its year-over-year change ---------------------------------

def supplier_yearly_value(orders: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Exact ordered value per (supplier_id, calendar year); a null order date is its own year."""
    q = (
        orders.where(F.col("supplier_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("supplier_id", "product_id", F.year("order_date").alias("year"))
        .agg(F.sum("quantity").alias("qty"))
    )
    valued = q.join(products.select("product_id", "unit_price"), "product_id")
    yearly = valued.groupBy("supplier_id", "year").agg(_money(F.sum(_value())).alias("total_value"))
    return yearly.join(suppliers.select("supplier_id"), "supplier_id", "left_semi").select(
        "supplier_id", F.col("year").cast("int").alias("year"), "total_value")


def supplier_yearly_value_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ordered value per (supplier_id, calendar year); a null order date is its own year;
    reads the Parquet tables under ``tables_dir``.
    """
    o, p, s = _load(spark, tables_dir, "purchase_orders", "products", "suppliers")
    return supplier_yearly_value(o, p, s)


def supplier_yoy_change(orders: DataFrame, products: DataFrame, suppliers: DataFrame,
                        threshold_pct: int = 20) -> DataFrame:
    """Supplier-years whose value moved by more than ``threshold_pct`` against the year before.

    ``lag`` over each supplier's years replaces a self-join of the yearly values; the previous row counts
    only when it is exactly the previous calendar year. The window is partitioned by supplier
    and runs over the yearly aggregate, a handful of rows per supplier. The filter is exact:
    |current - previous| * 100 > threshold * |previous|, so exactly the threshold stays out, and
    a previous value of zero or null never qualifies.
    """
    yearly = supplier_yearly_value(orders, products, suppliers).where(F.col("year").isNotNull())
    w = Window.partitionBy("supplier_id").orderBy("year")
    paired = yearly.select(
        "supplier_id", "year", "total_value",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("total_value").over(w).alias("prev_value"),
    ).where(F.col("prev_year") == F.col("year") - 1)
    change = F.col("total_value") - F.col("prev_value")
    kept = paired.where(
        (F.col("prev_value") != 0)
        & (F.abs(change) * 100 > F.abs(F.col("prev_value")) * threshold_pct)
    )
    return kept.select(
        "supplier_id",
        F.col("total_value").alias("current_year_value"),
        F.col("prev_value").alias("previous_year_value"),
        _money(change).alias("value_change"),
        (change.cast("double") / F.col("prev_value").cast("double") * 100.0).alias("percent_change"),
    )


def supplier_yoy_change_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier-years whose value moved by more than ``threshold_pct`` against the year before;
    reads the Parquet tables under ``tables_dir``.
    """
    o, p, s = _load(spark, tables_dir, "purchase_orders", "products", "suppliers")
    return supplier_yoy_change(o, p, s)


def supplier_value_rank_by_year(orders: DataFrame, products: DataFrame, suppliers: DataFrame,
                                k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` suppliers with the highest ordered value in each calendar year.

    Top-k per year runs in two rounds so no task holds a whole year: first per (year, bucket of
    supplier ids), keeping each bucket's top ``k``, then per year over at most
    ``k * salt_buckets`` survivors. Ties go to the lower supplier_id.
    """
    yearly = supplier_yearly_value(orders, products, suppliers).where(
        F.col("year").isNotNull() & F.col("total_value").isNotNull())
    order = [F.desc("total_value"), F.asc("supplier_id")]
    bucket = F.pmod(F.xxhash64("supplier_id"), F.lit(salt_buckets))
    first = (
        yearly.withColumn("bucket", bucket)
        .withColumn("r", F.row_number().over(Window.partitionBy("year", "bucket").orderBy(*order)))
        .where(F.col("r") <= k)
    )
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("year").orderBy(*order)))
    return final.where(F.col("rank") <= k).select(
        "year", F.col("rank").cast("int").alias("rank"), "supplier_id", "total_value")


def supplier_value_rank_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` suppliers with the highest ordered value in each calendar year; reads the Parquet
    tables under ``tables_dir``.
    """
    o, p, s = _load(spark, tables_dir, "purchase_orders", "products", "suppliers")
    return supplier_value_rank_by_year(o, p, s)


# --- order and shipment checks --------------------------------------------------------------

def unshipped_orders(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Orders that no shipment refers to, all order columns unchanged.

    Shipped order ids are deduplicated first (combined map-side), so an order shipped many
    times is one row in the anti join.
    """
    shipped = shipments.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return orders.join(shipped, "order_id", "left_anti")


def unshipped_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that no shipment refers to, all order columns unchanged; reads the Parquet tables
    under ``tables_dir``.
    """
    o, s = _load(spark, tables_dir, "purchase_orders", "shipments")
    return unshipped_orders(o, s)


def shipments_before_order(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipments dated before their own order, with how many days early."""
    joined = shipments.select("shipment_id", "order_id", "shipment_date").join(
        orders.select("order_id", "order_date"), "order_id")
    return joined.where(F.col("shipment_date") < F.col("order_date")).select(
        "shipment_id", "order_id", "shipment_date", "order_date",
        F.datediff("order_date", "shipment_date").alias("days_early"))


def shipments_before_order_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments dated before their own order, with how many days early; reads the Parquet tables
    under ``tables_dir``.
    """
    s, o = _load(spark, tables_dir, "shipments", "purchase_orders")
    return shipments_before_order(s, o)


def order_fulfilment_days_by_supplier(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per supplier: orders with a dated shipment, mean and largest wait to the first one."""
    first_ship = (
        shipments.where(F.col("order_id").isNotNull() & F.col("shipment_date").isNotNull())
        .groupBy("order_id").agg(F.min("shipment_date").alias("first_ship"))
    )
    waits = (
        orders.where(F.col("supplier_id").isNotNull() & F.col("order_date").isNotNull())
        .select("order_id", "supplier_id", "order_date")
        .join(first_ship, "order_id")
        .select("supplier_id", F.datediff("first_ship", "order_date").alias("wait"))
    )
    return waits.groupBy("supplier_id").agg(
        F.count("wait").alias("orders"),
        F.avg("wait").alias("avg_wait_days"),
        F.max("wait").cast("int").alias("max_wait_days"),
    )


def order_fulfilment_days_by_supplier_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: orders with a dated shipment, mean and largest wait to the first one; reads
    the Parquet tables under ``tables_dir``.
    """
    o, s = _load(spark, tables_dir, "purchase_orders", "shipments")
    return order_fulfilment_days_by_supplier(o, s)


def monthly_shipments_by_warehouse(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipments and the quantity of their orders per warehouse and calendar month."""
    dated = shipments.where(F.col("warehouse_id").isNotNull() & F.col("shipment_date").isNotNull())
    per_order = dated.groupBy(
        "warehouse_id", F.trunc("shipment_date", "month").alias("month"), "order_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    with_qty = per_order.join(orders.select("order_id", "quantity"), "order_id", "left")
    return with_qty.groupBy("warehouse_id", "month").agg(
        F.sum("n").alias("shipments"),
        F.sum(F.col("quantity").cast("long") * F.col("n")).alias("quantity"),
    )


def monthly_shipments_by_warehouse_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments and the quantity of their orders per warehouse and calendar month; reads the
    Parquet tables under ``tables_dir``.
    """
    s, o = _load(spark, tables_dir, "shipments", "purchase_orders")
    return monthly_shipments_by_warehouse(s, o)


def warehouse_shipping_time_by_shipment(warehouses: DataFrame, shipments: DataFrame,
                                        transit_times: DataFrame) -> DataFrame:
    """Per warehouse id: shipments with a transit row and their unrounded mean transit time."""
    timed = shipments.select("shipment_id", "warehouse_id").join(
        transit_times.select(F.col("date_id").alias("shipment_id"), "shipping_time"), "shipment_id")
    per_wh = timed.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("shipping_time").alias("t"),
        F.count("shipping_time").alias("n"),
    )
    return per_wh.join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id").select(
        "warehouse_id", "warehouse_name", "shipments",
        F.when(F.col("n") > 0, F.col("t").cast("double") / F.col("n")).alias("avg_shipping_time"))


def warehouse_shipping_time_by_shipment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per warehouse id: shipments with a transit row and their unrounded mean transit time; reads
    the Parquet tables under ``tables_dir``.
    """
    w, s, t = _load(spark, tables_dir, "warehouses", "shipments", "transit_times")
    return warehouse_shipping_time_by_shipment(w, s, t)


def transit_times_without_shipment(transit_times: DataFrame, shipments: DataFrame) -> DataFrame:
    """Transit rows whose date_id is no shipment's id (the by-id summary drops them)."""
    return transit_times.join(
        shipments.select(F.col("shipment_id").alias("date_id")), "date_id", "left_anti")


def transit_times_without_shipment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transit rows whose date_id is no shipment's id (the by-id summary drops them); reads the
    Parquet tables under ``tables_dir``.
    """
    t, s = _load(spark, tables_dir, "transit_times", "shipments")
    return transit_times_without_shipment(t, s)


def warehouse_monthly_shipping_time(shipments: DataFrame, transit_times: DataFrame) -> DataFrame:
    """Per warehouse id and calendar month of shipment: shipments with their own transit row and
    the unrounded mean transit time, to follow each warehouse's speed over time."""
    dated = shipments.where(F.col("warehouse_id").isNotNull() & F.col("shipment_date").isNotNull())
    timed = dated.select("shipment_id", "warehouse_id", F.trunc("shipment_date", "month").alias("month")).join(
        transit_times.select(F.col("date_id").alias("shipment_id"), "shipping_time"), "shipment_id")
    return timed.groupBy("warehouse_id", "month").agg(
        F.count(F.lit(1)).alias("shipments"), F.avg("shipping_time").alias("avg_shipping_time"))


def warehouse_monthly_shipping_time_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per warehouse id and calendar month of shipment: shipments with their own transit row and
    the unrounded mean transit time, to follow each warehouse's speed over time; reads the
    Parquet tables under ``tables_dir``.
    """
    s, t = _load(spark, tables_dir, "shipments", "transit_times")
    return warehouse_monthly_shipping_time(s, t)


def supplier_category_value(orders: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Exact ordered value and units per supplier and product category (orders of known
    suppliers and products), to see which suppliers carry which categories."""
    q = _quantity_by(orders.where(F.col("supplier_id").isNotNull() & F.col("product_id").isNotNull()),
                     "supplier_id", "product_id")
    known = q.join(suppliers.select("supplier_id"), "supplier_id", "left_semi")
    valued = known.join(products.select("product_id", "category", "unit_price"), "product_id")
    return valued.groupBy("supplier_id", "category").agg(
        _money(F.sum(_value())).alias("total_value"),
        F.sum("qty").cast("long").alias("total_quantity"))


def supplier_category_value_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ordered value and units per supplier and product category (orders of known suppliers
    and products), to see which suppliers carry which categories; reads the Parquet tables under
    ``tables_dir``.
    """
    o, p, s = _load(spark, tables_dir, "purchase_orders", "products", "suppliers")
    return supplier_category_value(o, p, s)
