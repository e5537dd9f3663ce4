"""A many-to-one lookup join that splits hot keys.

When one key holds a large share of the fact rows, a shuffle join sends all of them to one
task. ``lookup_join`` first counts fact rows per key (combined map-side) and takes the keys
holding more than ``1 / max_hot`` of the rows - at most ``max_hot`` of them, so the list is
bounded. Fact rows with those keys join a broadcast of just the matching dimension rows (one
per hot key, because the dimension is unique on the key: a proven size bound); all other rows
take the ordinary shuffle join. With no hot key it is a plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import shuffle_partitions


def hot_keys(facts: DataFrame, key: str, max_hot: int) -> list:
    """Keys holding more than 1 / ``max_hot`` of the non-null fact rows (at most ``max_hot``)."""
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n")).limit(max_hot).select(
        F.lit(False).alias("is_total"), F.col(key).alias("k"), "n")
    total = counts.agg(F.sum("n").alias("n")).select(
        F.lit(True).alias("is_total"), F.lit(None).cast(facts.schema[key].dataType).alias("k"), "n")
    # one job: both branches read the same aggregation, whose exchange Spark reuses
    rows = top.unionByName(total).collect()
    grand = next((r["n"] for r in rows if r["is_total"]), None) or 0
    if not grand:
        return []
    return [r["k"] for r in rows if not r["is_total"] and r["n"] * max_hot > grand]


def default_max_hot(facts: DataFrame) -> int:
    return 4 * shuffle_partitions(facts.sparkSession)


def lookup_join(facts: DataFrame, dims: DataFrame, key: str, how: str = "inner",
                max_hot: int | None = None, hot: list | None = None) -> DataFrame:
    """``facts.join(dims, key, how)`` for a ``dims`` unique on ``key``, splitting hot keys.

    ``hot`` may pass keys already found by ``hot_keys`` for the same facts.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported lookup join type {how!r}")
    if hot is None:
        hot = hot_keys(facts, key, max_hot or default_max_hot(facts))
    if not hot:
        return facts.join(dims, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = facts.where(is_hot).join(F.broadcast(dims.where(is_hot)), key, how)
    cold_facts = facts.where(~is_hot | F.col(key).isNull())
    cold_part = cold_facts.join(dims.where(~is_hot | F.col(key).isNull()), key, how)
    return hot_part.unionByName(cold_part)
