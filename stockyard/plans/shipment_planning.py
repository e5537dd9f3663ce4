"""Planning reports on shipments: how many are under way each day, and when newer ones should arrive.

A shipment's own transit time is that of the transit row whose date_id is its shipment_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.sources.files import load_table

LAST_DAY = dt.date(9999, 12, 31)
LEARN_BEFORE = dt.date(2023, 1, 1)  # transit times are learned from shipments before this day


def shipments_under_way_by_day(shipments: DataFrame, transit_times: DataFrame) -> DataFrame:
    """Shipments under way per warehouse, for each day on which their number changes.

    A shipment of n days is under way from its shipment_date on, for n days. Starts and ends are summed per day before
    they are added up in order, so a warehouse has at most one row a day to sort, however many shipments it has.
    Shipments without a warehouse, a date or at least one day of transit are left out.
    """
    first = F.unix_date("shipment_date").cast("bigint")
    legs = shipments.where("warehouse_id IS NOT NULL AND shipment_date IS NOT NULL").join(
        transit_times.where("shipping_time >= 1").select(F.col("date_id").alias("shipment_id"), "shipping_time"), "shipment_id")
    changes = legs.select("warehouse_id", F.inline(F.array(
        F.struct(first.alias("day"), F.lit(1).alias("change")),
        F.struct((first + F.col("shipping_time")).alias("day"), F.lit(-1).alias("change")))))
    per_day = changes.where(F.col("day") <= F.unix_date(F.lit(LAST_DAY))).groupBy("warehouse_id", "day").agg(
        F.sum("change").alias("change")).where("change <> 0")
    so_far = Window.partitionBy("warehouse_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("warehouse_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                          F.sum("change").over(so_far).alias("under_way"))


def shipments_under_way_by_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments under way per warehouse and day of change, from the Parquet tables under ``tables_dir``."""
    return shipments_under_way_by_day(*(load_table(spark, tables_dir, t) for t in ("shipments", "transit_times")))


def expected_arrivals(shipments: DataFrame, transit_times: DataFrame, learn_before: dt.date = LEARN_BEFORE) -> DataFrame:
    """(shipment_id, predicted_days, expected_on) per shipment from ``learn_before`` on.

    The prediction is the median transit time of earlier shipments from the same warehouse, or of all earlier ones
    where the warehouse has none: the guess with the least mean absolute error for what it knows. Negative transit times
    are taken for errors and not learned from. Without any earlier transit time there are no rows.
    """
    times = transit_times.where("shipping_time >= 0").select(F.col("date_id").alias("shipment_id"), "shipping_time")
    past = shipments.where(F.col("shipment_date") < F.lit(learn_before)).join(times, "shipment_id")
    # counted first: a median then needs one row per different transit time
    counted = past.groupBy("warehouse_id", "shipping_time").agg(F.count("*").alias("n"))
    median = F.percentile("shipping_time", F.lit(0.5), F.col("n"))
    by_warehouse = counted.groupBy("warehouse_id").agg(median.alias("own_days"))
    newer = shipments.where(F.col("shipment_date") >= F.lit(learn_before)).join(by_warehouse, "warehouse_id", "left")
    days = F.coalesce("own_days", counted.agg(median).scalar())
    return newer.select("shipment_id", "shipment_date", days.alias("predicted_days")).where("predicted_days IS NOT NULL").select(
        "shipment_id", "predicted_days",
        F.date_add("shipment_date", F.floor(F.col("predicted_days") + 0.5).cast("int")).alias("expected_on"))


def expected_arrivals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected arrivals of shipments since 2023, from the Parquet tables under ``tables_dir``."""
    return expected_arrivals(*(load_table(spark, tables_dir, t) for t in ("shipments", "transit_times")))
