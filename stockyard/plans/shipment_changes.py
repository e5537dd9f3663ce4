"""Shipment change-log jobs: apply the log, keep the audit history, store the results together.

Three tables follow from a change log: shipments, transit times and the audit history. Plain Parquet tables
cannot be changed together, so the three are parts of one shipping table, partitioned by batch: a single write
adds them all. The same table serves the change stream (``stockyard.streaming.shipment_stream``), which adds
a partition per micro-batch.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.operators.changes import (
    changes_finding_shipments,
    ignored_changes,
    shipment_history,
    shipments_after_changes,
    transit_times_after_changes,
)
from stockyard.schemas import SHIPMENT_HISTORY, SHIPMENTS, TRANSIT_TIMES
from stockyard.session import checkpoint_root, new_database, new_work_dir, session_setting
from stockyard.sources.catalog import create_empty_table, max_key, qualified, write_table
from stockyard.sources.files import load_table

#: Columns of the shipping table: those of its parts, each null where a part has no such column.
BATCH_REPORT = T.StructType([T.StructField(name, T.LongType()) for name in (
    "batch_id", "first_seq", "last_seq", "changes", "rows_applied", "history_rows")])
SHIPPING = T.StructType(list({f.name: f for schema in (SHIPMENTS, TRANSIT_TIMES, SHIPMENT_HISTORY, BATCH_REPORT)
                              for f in [T.StructField("part", T.StringType()), *schema]}.values())
                        + [T.StructField("deleted", T.BooleanType())])


def _load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, n) for n in names]


def shipments_after_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments after the log: updated dates set (even to null), deleted shipments removed; reads
    the Parquet tables under ``tables_dir``.
    """
    shipments, changes = _load(spark, tables_dir, "shipments", "shipment_changes")
    return shipments_after_changes(shipments, changes)


def transit_times_after_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transit rows after the log: the last UPDATE per id sets date and duration (even null); reads
    the Parquet tables under ``tables_dir``.
    """
    transit, changes = _load(spark, tables_dir, "transit_times", "shipment_changes")
    return transit_times_after_changes(transit, changes)


def ignored_shipment_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that touch no shipment: ``reason`` 'unknown' (never an id) or 'deleted'; reads the
    Parquet tables under ``tables_dir``.
    """
    shipments, changes = _load(spark, tables_dir, "shipments", "shipment_changes")
    return ignored_changes(shipments, changes)


def append_shipment_history(spark: SparkSession, shipments: DataFrame, changes: DataFrame,
                            database: str, table: str = "shipment_history") -> DataFrame:
    """Append the audit rows of ``changes`` to ``database.table``, ids after its highest."""
    create_empty_table(spark, table, SHIPMENT_HISTORY, database)
    start = max_key(spark, table, "history_id", database)
    rows = shipment_history(shipments, changes, start_after=start)
    write_table(rows, table, database, "append")
    return spark.table(qualified(table, database))


def shipment_history_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit history of the whole change log, appended to a new history table."""
    shipments, changes = _load(spark, tables_dir, "shipments", "shipment_changes")
    return append_shipment_history(spark, shipments, changes, new_database(spark, "shipping"))


def write_batch(path: str, batch: int, parts: dict[str, DataFrame]) -> None:
    """Write the rows of all ``parts`` as one partition of the shipping table, replacing it if it exists.

    One job writes them beside the table and moves the finished partition into place, so that readers
    see all parts of a batch or none.
    """
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True),
                  (df.withColumn("part", F.lit(name)) for name, df in parts.items()))
    columns = {c: F.col(c) if c in rows.columns else F.lit(None) for c in SHIPPING.names}
    typed = rows.select(*(columns[f.name].cast(f.dataType).alias(f.name) for f in SHIPPING), F.lit(batch).alias("batch"))
    # with an open file per partition, of which there is one, tasks need not sort their rows by partition first
    with session_setting(rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "1"):
        typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def read_part(spark: SparkSession, path: str, part: str) -> DataFrame:
    """The rows of one part of the shipping table in all batches, with their ``batch``."""
    schema = T.StructType([*SHIPPING.fields, T.StructField("batch", T.IntegerType())])
    return spark.read.schema(schema).parquet(path).where(F.col("part") == part)


def apply_change_log(spark: SparkSession, path: str, shipments: DataFrame, transit: DataFrame,
                     changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store shipments, transit times and history after the log together; return the three.

    They are written to a shipping table at ``path``, as one batch: all three appear, or none does.
    """
    checkpoint_root(spark)
    found = changes_finding_shipments(shipments, changes).checkpoint()
    write_batch(path, 0, {"shipments": shipments_after_changes(shipments, changes, found),
                          "transit_times": transit_times_after_changes(transit, changes),
                          "history": shipment_history(shipments, changes, found=found)})
    return tuple(read_part(spark, path, part).select(*schema.names) for part, schema in (
        ("shipments", SHIPMENTS), ("transit_times", TRANSIT_TIMES), ("history", SHIPMENT_HISTORY)))


def shipments_after_changes_committed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole log, storing all three tables together; return the stored shipments.

    They are stored under the session's checkpoint folder, which is shared storage.
    """
    tables = _load(spark, tables_dir, "shipments", "transit_times", "shipment_changes")
    return apply_change_log(spark, new_work_dir(spark, "changes"), *tables)[0]
