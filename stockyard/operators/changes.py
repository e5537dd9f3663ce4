"""Applying a shipment change log, and the audit history of updates and deletes.

A change log has the columns ``seq, shipment_id, op, shipment_date, shipping_time, changed_at``;
changes apply one at a time in ascending ``seq``. The effect of applying them all is computed
with aggregations and joins instead of one change at a time:

* A shipment is removed by its first DELETE (``del_seq``, the smallest DELETE seq per id).
* A change *finds* its shipment when the id is an input shipment and ``seq <= del_seq``
  (the DELETE itself included); later changes and unknown ids change nothing there.
* The final date of a kept shipment is the date of its last UPDATE that found it (a null date
  included), and transit times take every UPDATE with a matching ``date_id``, deleted or not.
* Each logged change's old date is the previous logged change's new date, or the input date
  for the first. That is a lag per shipment. A plain window gives it; only shipments with a large share
  of all changes are spread over sorted ranges, so that none fills one task.

Per-id aggregates use ``max_by``/``min`` with map-side partial aggregation, so hot ids are
combined before the shuffle; each change finds its shipment through ``lookup_join``, which sends
the changes of hot ids to a broadcast of just those shipments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.joins import default_max_hot, hot_keys, lookup_join
from stockyard.operators.ordering import dense_key, lag_with_hot_keys

UPDATE = "UPDATE"
DELETE = "DELETE"


def first_deletes(changes: DataFrame) -> DataFrame:
    """(shipment_id, del_seq): the first DELETE of every id that has one."""
    return changes.where(F.col("op") == DELETE).groupBy("shipment_id").agg(
        F.min("seq").alias("del_seq"))


def changes_finding_shipments(shipments: DataFrame, changes: DataFrame, hot: list | None = None) -> DataFrame:
    """The changes that find their shipment, with the shipment's input date as ``orig_date``.

    ``hot`` may pass the shipments that hold a large share of the changes, if they are known.
    """
    if hot is None:
        hot = hot_keys(changes, "shipment_id", default_max_hot(changes))
    known = lookup_join(
        changes, shipments.select("shipment_id", F.col("shipment_date").alias("orig_date")),
        "shipment_id", hot=hot)
    with_del = lookup_join(known, first_deletes(changes), "shipment_id", "left", hot=hot)
    return with_del.where(F.col("del_seq").isNull() | (F.col("seq") <= F.col("del_seq"))).drop("del_seq")


def shipments_after_changes(shipments: DataFrame, changes: DataFrame,
                            found: DataFrame | None = None) -> DataFrame:
    """Shipments after the log: updated dates set (even to null), deleted shipments removed.

    ``found`` may pass ``changes_finding_shipments(shipments, changes)`` already computed.
    """
    found = found if found is not None else changes_finding_shipments(shipments, changes)
    is_update = F.col("op") == UPDATE
    last = found.where(F.col("op").isin(UPDATE, DELETE)).groupBy("shipment_id").agg(
        F.max_by(F.when(is_update, F.struct(F.col("shipment_date").alias("d"))), F.when(is_update, F.col("seq"))).alias("u"),
        F.max(~is_update).alias("__deleted"))
    joined = shipments.join(last, "shipment_id", "left")
    return joined.where(~F.coalesce("__deleted", F.lit(False))).select(
        *[F.when(F.col("u").isNotNull(), F.col("u.d")).otherwise(F.col(c)).alias(c)
          if c == "shipment_date" else F.col(c) for c in shipments.columns])


def transit_times_after_changes(transit_times: DataFrame, changes: DataFrame) -> DataFrame:
    """Transit rows after the log: the last UPDATE per id sets date and duration (even null)."""
    last_update = changes.where(F.col("op") == UPDATE).groupBy("shipment_id").agg(
        F.max_by(F.struct(F.col("shipment_date").alias("d"), F.col("shipping_time").alias("t")),
                 F.col("seq")).alias("u"))
    joined = transit_times.join(
        last_update.withColumnRenamed("shipment_id", "date_id"), "date_id", "left")
    matched = F.col("u").isNotNull()
    return joined.select(
        "date_id",
        F.when(matched, F.col("u.d")).otherwise(F.col("shipment_date")).alias("shipment_date"),
        F.when(matched, F.col("u.t")).otherwise(F.col("shipping_time")).alias("shipping_time"),
    )


def shipment_history(shipments: DataFrame, changes: DataFrame, start_after: int = 0,
                     changed_at_default: F.Column | None = None,
                     found: DataFrame | None = None) -> DataFrame:
    """One audit row per change that finds its shipment, ids continuing after ``start_after``.

    Columns: history_id, shipment_id, operation_type, old_shipment_date, new_shipment_date,
    change_timestamp. ``history_id`` follows ``seq``. Without a ``changed_at`` value the
    timestamp defaults to the current local time. ``found`` may pass the changes that find
    their shipment, already computed.
    """
    hot = hot_keys(changes, "shipment_id", default_max_hot(changes))
    found = found if found is not None else changes_finding_shipments(shipments, changes, hot)
    found = found.select(
        "seq", "shipment_id", "op", "orig_date",
        F.when(F.col("op") == UPDATE, F.col("shipment_date")).alias("new_date"),
        F.coalesce(F.col("changed_at"), changed_at_default if changed_at_default is not None
                   else F.localtimestamp()).alias("changed_at"),
    )
    lagged = lag_with_hot_keys(found, "shipment_id", "seq", ["new_date"], hot)
    rows = lagged.select(
        "seq", "shipment_id", F.col("op").alias("operation_type"),
        F.when(F.col("prev_exists"), F.col("prev_new_date")).otherwise(F.col("orig_date"))
        .alias("old_shipment_date"),
        F.col("new_date").alias("new_shipment_date"),
        F.col("changed_at").cast("timestamp_ntz").alias("change_timestamp"),
    )
    # seq is unique in a change log, so history ids need no tie-breaker
    keyed = dense_key(rows, "history_id", ["seq"], start_after=start_after, unique_order=True)
    return keyed.select("history_id", "shipment_id", "operation_type", "old_shipment_date",
                        "new_shipment_date", "change_timestamp")


def ignored_changes(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that touch no shipment: ``reason`` 'unknown' (never an id) or 'deleted'."""
    hot = hot_keys(changes, "shipment_id", default_max_hot(changes))
    ids = shipments.select("shipment_id").withColumn("__known", F.lit(True))
    known = lookup_join(changes, shipments.select("shipment_id"), "shipment_id", "left_semi", hot=hot)
    dels = first_deletes(known)
    tagged = lookup_join(lookup_join(changes, ids, "shipment_id", "left", hot=hot),
                         dels, "shipment_id", "left", hot=hot)
    reason = (
        F.when(F.col("__known").isNull(), F.lit("unknown"))
        .when(F.col("del_seq").isNotNull() & (F.col("seq") > F.col("del_seq")), F.lit("deleted"))
    )
    return tagged.select("seq", "shipment_id", "op", reason.alias("reason")).where(
        F.col("reason").isNotNull())
