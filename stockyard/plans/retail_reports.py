"""Reports over the raw retail export: revenue, invoices, customers, cancellations, cohorts.

All reports read ``retail_raw`` as given, repeats included. A line's value is Quantity times
UnitPrice, null when either is null or NaN, cancellations (negative quantity) counting with
their sign. InvoiceDate is text ``M/d/yyyy H:mm``. Every report is one or two aggregations with
map-side combining, so the hot stock code and repeated lines are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.functions.datetimes import parse_timestamp
from stockyard.functions.missing import exact_line_value, line_value
from stockyard.operators.companions import top_companions
from stockyard.sources.files import load_table

INVOICE_DATE_PATTERN = "M/d/yyyy H:mm"


def _invoice_time(pattern: str = INVOICE_DATE_PATTERN) -> F.Column:
    return parse_timestamp("InvoiceDate", pattern)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "retail_raw")


def revenue_by_country_month(raw: DataFrame) -> DataFrame:
    """Sales value, lines and distinct invoices per Country text and calendar month."""
    lines = raw.select(
        F.col("Country").alias("country"),
        F.trunc(F.to_date(_invoice_time()), "month").alias("month"),
        line_value().alias("v"), "InvoiceNo",
    )
    return lines.groupBy("country", "month").agg(
        F.sum("v").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
    )


def revenue_by_country_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales value, lines and distinct invoices per Country text and calendar month; reads the
    Parquet tables under ``tables_dir``.
    """
    return revenue_by_country_month(_raw(spark, tables_dir))


def top_products_by_revenue(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stock codes with the highest sales value, ranked 1..k (ties by code)."""
    per_code = raw.select("StockCode", "Quantity", exact_line_value().alias("v")).groupBy("StockCode").agg(
        F.sum("v").alias("revenue"), F.sum("Quantity").alias("quantity"))
    top = per_code.where(F.col("revenue").isNotNull()).orderBy(
        F.desc("revenue"), F.asc("StockCode")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("StockCode")))
    return top.select(rank.cast("int").alias("rank"), "StockCode", F.col("revenue").cast("double").alias("revenue"),
                      F.col("quantity").cast("long").alias("quantity"))


def top_products_by_revenue_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` stock codes with the highest sales value, ranked 1..k (ties by code); reads the
    Parquet tables under ``tables_dir``.
    """
    return top_products_by_revenue(_raw(spark, tables_dir))


def customer_summary(raw: DataFrame) -> DataFrame:
    """Per customer: distinct invoices, lines, sales value, first and last invoice time."""
    lines = raw.where(F.col("CustomerID").isNotNull()).select(
        F.col("CustomerID").alias("customer_id"), "InvoiceNo",
        line_value().alias("v"), _invoice_time().alias("t"))
    return lines.groupBy("customer_id").agg(
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("v").alias("revenue"),
        F.min("t").alias("first_invoice_at"),
        F.max("t").alias("last_invoice_at"),
    )


def customer_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: distinct invoices, lines, sales value, first and last invoice time; reads the
    Parquet tables under ``tables_dir``.
    """
    return customer_summary(_raw(spark, tables_dir))


def invoice_totals(raw: DataFrame) -> DataFrame:
    """Per invoice: lines, units, sales value, earliest time and whether it is a cancellation."""
    lines = raw.select("InvoiceNo", "Quantity", line_value().alias("v"), _invoice_time().alias("t"))
    return lines.groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("long").alias("quantity"),
        F.sum("v").alias("revenue"),
        F.min("t").alias("invoice_at"),
    ).withColumn("cancelled", F.col("InvoiceNo").startswith("C"))


def invoice_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice: lines, units, sales value, earliest time and whether it is a cancellation;
    reads the Parquet tables under ``tables_dir``.
    """
    return invoice_totals(_raw(spark, tables_dir))


def daily_sales(raw: DataFrame) -> DataFrame:
    """Per calendar day: sales value, distinct invoices and distinct known customers."""
    lines = raw.select(F.to_date(_invoice_time()).alias("day"), "InvoiceNo", "CustomerID",
                       line_value().alias("v"))
    return lines.groupBy("day").agg(
        F.sum("v").alias("revenue"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def daily_sales_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: sales value, distinct invoices and distinct known customers; reads the
    Parquet tables under ``tables_dir``.
    """
    return daily_sales(_raw(spark, tables_dir))


def cancellations_by_product(raw: DataFrame) -> DataFrame:
    """Per stock code with a cancelled line: cancelled lines and units against all its lines."""
    cancelled = F.col("InvoiceNo").startswith("C")
    per_code = raw.groupBy("StockCode").agg(
        F.count_if(cancelled).alias("cancelled_lines"),
        (-F.sum(F.when(cancelled, F.col("Quantity")))).cast("long").alias("cancelled_quantity"),
        F.count(F.lit(1)).alias("total_lines"),
    )
    return per_code.where(F.col("cancelled_lines") > 0).withColumn(
        "cancel_rate", F.col("cancelled_lines") / F.col("total_lines"))


def cancellations_by_product_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock code with a cancelled line: cancelled lines and units against all its lines; reads
    the Parquet tables under ``tables_dir``.
    """
    return cancellations_by_product(_raw(spark, tables_dir))


def monthly_cohorts(raw: DataFrame) -> DataFrame:
    """Customers per month of first purchase, counted in each later month in which they buy.

    Each customer's active months are gathered into a set (bounded by the months in the data,
    and combined map-side), so one shuffle by customer gives both the cohort month and the
    offsets; a final count per (cohort, offset) needs no distinct, as each customer adds at most
    one row to it.
    """
    months = raw.where(F.col("CustomerID").isNotNull()).select(
        "CustomerID", F.trunc(F.to_date(_invoice_time()), "month").alias("m"))
    per_customer = months.groupBy("CustomerID").agg(F.collect_set("m").alias("ms"))
    exploded = per_customer.select(
        F.array_min("ms").alias("cohort_month"), F.explode("ms").alias("m"))
    offset = (
        (F.year("m") - F.year("cohort_month")) * 12 + F.month("m") - F.month("cohort_month")
    ).cast("int")
    return exploded.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers"))


def monthly_cohorts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per month of first purchase, counted in each later month in which they buy; reads
    the Parquet tables under ``tables_dir``.
    """
    return monthly_cohorts(_raw(spark, tables_dir))


def product_yoy_change(raw: DataFrame, threshold_pct: int = 20) -> DataFrame:
    """Stock codes whose yearly sales value moved by more than ``threshold_pct`` percent.

    Each year pairs only with the immediately previous year of the same code; a year without a
    value does not pair. The window runs over the yearly aggregate (a few rows per code).
    """
    yearly = raw.select(
        "StockCode", F.year(_invoice_time()).alias("year"), exact_line_value().alias("v")
    ).groupBy("StockCode", "year").agg(F.sum("v").alias("value"))
    w = Window.partitionBy("StockCode").orderBy("year")
    paired = yearly.select(
        "StockCode", "year", F.col("value").alias("current_value"),
        F.lag("year").over(w).alias("py"), F.lag("value").over(w).alias("previous_value"),
    ).where(F.col("py") == F.col("year") - 1)
    change = F.col("current_value") - F.col("previous_value")
    kept = paired.where(
        (F.col("previous_value") != 0)
        & (F.abs(change) * 100 > F.abs(F.col("previous_value")) * threshold_pct)
    )
    return kept.select(
        "StockCode", F.col("year").cast("int").alias("year"), F.col("current_value").cast("double").alias("current_value"),
        F.col("previous_value").cast("double").alias("previous_value"), change.cast("double").alias("value_change"),
        (change.cast("double") / F.col("previous_value").cast("double") * 100).alias("percent_change"))


def product_yoy_change_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes whose yearly sales value moved by more than ``threshold_pct`` percent; reads the
    Parquet tables under ``tables_dir``.
    """
    return product_yoy_change(_raw(spark, tables_dir))


def customer_rfm(raw: DataFrame) -> DataFrame:
    """Per customer: recency (days from the last purchase to the export's last day),
    frequency (distinct invoices) and monetary value (sales value), for segmenting customers.

    The export's last day is one global maximum, taken first as a single value.
    """
    known = raw.where(F.col("CustomerID").isNotNull()).select(
        F.col("CustomerID").alias("customer_id"), "InvoiceNo",
        F.to_date(_invoice_time()).alias("day"), line_value().alias("v"))
    last_day = raw.agg(F.max(F.to_date(_invoice_time())).alias("d")).first()["d"]
    per_customer = known.groupBy("customer_id").agg(
        F.max("day").alias("last_day"), F.count_distinct("InvoiceNo").alias("frequency"),
        F.sum("v").alias("monetary"))
    return per_customer.select(
        "customer_id", F.datediff(F.lit(last_day), F.col("last_day")).alias("recency_days"),
        "frequency", "monetary")


def customer_rfm_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: recency (days from the last purchase to the export's last day), frequency
    (distinct invoices) and monetary value (sales value), for segmenting customers; reads the
    Parquet tables under ``tables_dir``.
    """
    return customer_rfm(_raw(spark, tables_dir))


def cancellations_by_country(raw: DataFrame) -> DataFrame:
    """Per Country text (null one group): all lines, cancelled lines, their share and the sales
    value the cancellations took back (a negative number)."""
    cancelled = F.col("InvoiceNo").startswith("C")
    return raw.select(F.col("Country").alias("country"), cancelled.alias("c"), line_value().alias("v")) \
        .groupBy("country").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("c").alias("cancelled_lines"),
            F.sum(F.when(F.col("c"), F.col("v"))).alias("cancelled_value"),
        ).withColumn("cancel_rate", F.col("cancelled_lines") / F.col("lines"))


def cancellations_by_country_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Country text (null one group): all lines, cancelled lines, their share and the sales
    value the cancellations took back (a negative number); reads the Parquet tables under
    ``tables_dir``.
    """
    return cancellations_by_country(_raw(spark, tables_dir))


def invoice_size_distribution(raw: DataFrame) -> DataFrame:
    """How many invoices have each number of lines, with their mean sales value.

    Two aggregations: lines and value per invoice (combined map-side), then invoices per line
    count; the second runs on one row per invoice.
    """
    per_invoice = raw.select("InvoiceNo", line_value().alias("v")).groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("v").alias("value"))
    return per_invoice.groupBy("lines").agg(
        F.count(F.lit(1)).alias("invoices"), F.avg("value").alias("avg_invoice_value"))


def invoice_size_distribution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices per number of lines and their mean sales value; reads the Parquet tables under
    ``tables_dir``."""
    return invoice_size_distribution(_raw(spark, tables_dir))


def bought_together(raw: DataFrame, top: int = 5) -> DataFrame:
    """Per StockCode, the ``top`` other codes that share the most invoices with it, ranked from 1.

    Cancellations are left out and repeated lines count once.
    """
    return top_companions(raw.where(~F.col("InvoiceNo").startswith("C")), "InvoiceNo", "StockCode", top).withColumnRenamed(
        "sets", "invoices")


def bought_together_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five codes most often on the same invoices as each stock code."""
    return bought_together(_raw(spark, tables_dir))
