"""Units that each stock code is likely to sell in the next four weeks, for reordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.datetimes import parse_timestamp
from stockyard.plans.retail_reports import INVOICE_DATE_PATTERN
from stockyard.sources.files import load_table

SPAN_DAYS = 28
SPANS = 13  # spans that a forecast looks back on: a year


def demand_forecast(raw: DataFrame) -> DataFrame:
    """(StockCode, test_units, next_units) per code with a sale.

    A forecast is the median of the units sold in each of the 13 four-week spans before, a span without sales being 0;
    single large orders don't move it. ``next_units`` is for the four weeks after the latest invoice date, ``test_units`` for
    the four that end with it, from earlier lines only, to compare with what was sold. Sales without a date count in no span.
    """
    day = F.to_date(parse_timestamp("InvoiceDate", INVOICE_DATE_PATTERN))
    latest = raw.agg(F.max(day)).scalar()
    sales = raw.where("Quantity > 0 AND NOT coalesce(startswith(InvoiceNo, 'C'), false)").select(
        "StockCode", "Quantity", F.floor(F.datediff(latest, day) / SPAN_DAYS).alias("span"))
    # one aggregation, combined before its shuffle, gives the units of every span
    units = sales.groupBy("StockCode").agg(F.array(*(
        F.coalesce(F.sum(F.when(F.col("span") == i, F.col("Quantity"))), F.lit(0)) for i in range(SPANS + 1))).alias("units"))

    def median(first: int) -> F.Column:
        return F.sort_array(F.slice("units", first, SPANS))[SPANS // 2].cast("double")

    return units.select("StockCode", median(2).alias("test_units"), median(1).alias("next_units"))


def demand_forecast_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of all stock codes, from the Parquet tables under ``tables_dir``."""
    return demand_forecast(load_table(spark, tables_dir, "retail_raw"))
