"""Keeping shipments, transit times and the audit history current as changes arrive.

What a batch did goes to the shipping table as one partition: the changed shipments and transit rows, the
history rows and a line of the batch report. The next batches read from there, and from the starting tables in
its first partition, how the shipments that they change stood before.

Progress lives in the stream's checkpoint. After a failure Spark runs the unfinished batch again. It only reads
the partitions before its own, which is written again with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockyard.operators.changes import DELETE, UPDATE
from stockyard.operators.ordering import dense_key
from stockyard.plans.shipment_changes import BATCH_REPORT, read_part, write_batch
from stockyard.schemas import SHIPMENT_CHANGES, SHIPMENT_HISTORY, SHIPMENTS, TRANSIT_TIMES
from stockyard.session import checkpoint_root, session_setting

BATCH_IDS = 2_000_000  # ids of changed shipments sent to every executor, at most


def _standing_before(spark: SparkSession, path: str, batch: int, ids: DataFrame) -> DataFrame:
    """(shipment_id, present, date, timed) before ``batch``, of those ``ids`` that a shipment or a transit row has."""
    ships = read_part(spark, path, "shipments").where(F.col("batch") < batch).select(
        "shipment_id", F.struct("batch", (~F.coalesce("deleted", F.lit(False))).alias("present"),
                                F.col("shipment_date").alias("date")).alias("ship"), F.lit(False).alias("timed"))
    times = read_part(spark, path, "transit_times").where("batch = 0").select(
        F.col("date_id").alias("shipment_id"), F.lit(None).cast(ships.schema["ship"].dataType).alias("ship"),
        F.lit(True).alias("timed"))
    # the starting tables are much larger than a batch, so only rows of changed shipments are shuffled
    known = ships.union(times).join(F.broadcast(ids) if ids.count() <= BATCH_IDS else ids, "shipment_id", "left_semi")
    return known.groupBy("shipment_id").agg(F.max("ship").alias("ship"), F.max("timed").alias("timed")).select(
        "shipment_id", F.coalesce("ship.present", F.lit(False)).alias("present"), "ship.date", "timed")


def _apply(changes: DataFrame, before: DataFrame) -> DataFrame:
    """``changes`` with the date before and after each, and whether it found its shipment and a transit row."""
    in_order = Window.partitionBy("shipment_id").orderBy("seq")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    known = changes.join(before, "shipment_id", "left").withColumn(
        "new_date", F.when(F.col("op") == UPDATE, F.col("shipment_date")))
    return known.select(
        "seq", "shipment_id", "op", "new_date", "shipping_time", "changed_at",
        F.when(F.row_number().over(in_order) == 1, F.col("date")).otherwise(F.lag("new_date").over(in_order)).alias("old_date"),
        (F.coalesce("present", F.lit(False)) & (F.count_if(F.col("op") == DELETE).over(earlier) == 0)).alias("found"),
        (F.coalesce("timed", F.lit(False)) & F.coalesce(F.col("op") == UPDATE, F.lit(False))).alias("timed"))


def _store_batch(changes: DataFrame, batch_id: int, path: str) -> None:
    # Streams turn adaptive execution off for the sake of stored state. This one has none.
    with session_setting(changes.sparkSession, "spark.sql.adaptive.enabled", "true"):
        _write_changes(changes, batch_id, path)


def _write_changes(changes: DataFrame, batch_id: int, path: str) -> None:
    spark, batch = changes.sparkSession, batch_id + 1
    ids = changes.select("shipment_id").distinct().checkpoint()
    applied = _apply(changes, _standing_before(spark, path, batch, ids)).checkpoint()
    low, high, size, changed, logged = applied.agg(
        F.min("seq"), F.max("seq"), F.count("*"), F.count_if(F.col("found") | F.col("timed")), F.count_if("found")).first()
    if not size:
        return
    reports = read_part(spark, path, "report").where("batch > 0")
    before, last_id = reports.where(F.col("batch") < batch).agg(F.max("last_seq"), F.sum("history_rows")).first()
    later = reports.where(F.col("batch") >= batch).agg(F.max("last_seq")).first()[0]
    if before is not None and low <= before:
        raise ValueError(f"change seq {low} arrived after seq {before} was applied")
    if later not in (None, high):
        raise ValueError(f"batch {batch_id} is stored with changes up to seq {later}, but now reaches seq {high}: "
                         "a stream over an existing shipping table must go on with its own checkpoint")
    found = applied.where("found")
    history = dense_key(found, "history_id", ["seq"], start_after=last_id or 0, unique_order=True)
    write_batch(path, batch, {
        "shipments": found.groupBy("shipment_id").agg(F.max_by(F.struct("new_date", "op"), "seq").alias("last")).select(
            "shipment_id", F.col("last.new_date").alias("shipment_date"), (F.col("last.op") == DELETE).alias("deleted")),
        "transit_times": applied.where("timed").groupBy(F.col("shipment_id").alias("date_id")).agg(
            F.max_by(F.struct("new_date", "shipping_time"), "seq").alias("last")).select(
            "date_id", F.col("last.new_date").alias("shipment_date"), "last.shipping_time"),
        "history": history.select(
            "history_id", "shipment_id", F.col("op").alias("operation_type"), F.col("old_date").alias("old_shipment_date"),
            F.col("new_date").alias("new_shipment_date"),
            F.coalesce("changed_at", F.localtimestamp()).alias("change_timestamp")),
        "report": spark.createDataFrame([(batch_id, low, high, size, changed, logged)], BATCH_REPORT)})


def start_change_stream(spark: SparkSession, changes_dir: str, table_path: str, checkpoint_dir: str,
                        shipments: DataFrame | None = None, transit_times: DataFrame | None = None,
                        files_per_batch: int | None = None, available_now: bool = True,
                        file_format: str = "parquet") -> StreamingQuery:
    """Start applying the change files under ``changes_dir`` to the shipping table at ``table_path``.

    The first start needs ``shipments`` and ``transit_times`` and stores them as the table's first batch; later
    starts resume from the stream's checkpoint. Changes must arrive in ascending ``seq``; a batch with an earlier
    one stops the stream. ``files_per_batch`` bounds what one micro-batch holds.
    """
    checkpoint_root(spark)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path}/batch=0")
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        if shipments is None or transit_times is None:
            raise ValueError("a new change stream needs the starting shipments and transit times")
        write_batch(table_path, 0, {"shipments": shipments, "transit_times": transit_times})

    reader = spark.readStream.schema(SHIPMENT_CHANGES).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.load(changes_dir).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: _store_batch(batch, batch_id, table_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_tables(spark: SparkSession, table_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(shipments, transit_times, shipment_history) of a shipping table after its last batch."""
    def latest(part: str, key: str, *columns: str) -> tuple[DataFrame, DataFrame]:
        rows = read_part(spark, table_path, part)
        changed = rows.where("batch > 0").groupBy(key).agg(F.max_by(F.struct(*columns), "batch").alias("last"))
        return rows.where("batch = 0").join(changed, key, "left"), F.col("last").isNotNull()

    ships, moved = latest("shipments", "shipment_id", "shipment_date", "deleted")
    times, timed = latest("transit_times", "date_id", "shipment_date", "shipping_time")
    return (
        ships.where(~F.coalesce("last.deleted", F.lit(False))).withColumn(
            "shipment_date", F.when(moved, F.col("last.shipment_date")).otherwise(F.col("shipment_date"))).select(*SHIPMENTS.names),
        times.select("date_id", *(F.when(timed, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c)
                                  for c in ("shipment_date", "shipping_time"))).select(*TRANSIT_TIMES.names),
        read_part(spark, table_path, "history").select(*SHIPMENT_HISTORY.names))


def batch_report(spark: SparkSession, table_path: str) -> DataFrame:
    """Per micro-batch with changes: batch_id, first_seq, last_seq, changes, rows_applied, history_rows.

    ``rows_applied`` counts the changes that reached a shipment or a transit row.
    """
    return read_part(spark, table_path, "report").select(*BATCH_REPORT.names)
