"""Which items are found together most often, from the sets that hold them.

Counting every pair of items in a hash table costs far more than making the pairs. Here each item is sent,
with the other items of each of its sets, to the one task that counts for it. That task counts by sorting whole
arrays of numbers, so the pairs themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.ordering import dense_key
from stockyard.session import shuffle_partitions, store

ITEMS_PER_BLOCK = 1000  # items of one set that are paired in one go
PAIRS_PER_TASK = 10_000_000  # on average; a task holds its different pairs in memory
BROADCAST_ITEMS = 1_000_000  # different items sent to every executor, at most; about 60 MB
_LOW = (1 << 32) - 1


def _add_up(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs in ascending order, and the sum of the counts of each."""
    fresh, fresh_counts = np.unique(np.concatenate(pairs[1:]), return_counts=True)
    both = np.concatenate([pairs[0], fresh])
    order = np.argsort(both, kind="stable")
    both, summed = both[order], np.concatenate([counts[0], fresh_counts])[order]
    starts = np.flatnonzero(np.diff(both, prepend=-1))
    return both[starts], np.add.reduceat(summed, starts) if len(starts) else summed


def _count_companions(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """From rows of an item and a list of items in one of its sets, each item's most frequent companions."""
    known, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    waiting, size = [], 0
    for batch in batches:
        lists = batch.column("others")
        items = np.repeat(batch.column("item").to_numpy(), lists.value_lengths().to_numpy())
        others = lists.flatten().to_numpy()
        waiting.append((items.astype(np.int64) << 32 | others)[items != others])
        size += len(waiting[-1])
        if size > max(len(known), PAIRS_PER_TASK // 2):
            known, counts = _add_up([known, *waiting], [counts])
            waiting, size = [], 0
    if waiting:
        known, counts = _add_up([known, *waiting], [counts])
    # by item, then most sets first; equal ones stay in the order of the companion
    order = np.argsort((known >> 32 << 32) + (_LOW - counts), kind="stable")
    known, counts = known[order], counts[order]
    items = known >> 32
    starts = np.flatnonzero(np.diff(items, prepend=-1))
    rank = np.arange(len(items)) - np.repeat(starts, np.diff(starts, append=len(items))) + 1
    best = rank <= top
    yield pa.RecordBatch.from_arrays(
        [pa.array(items[best]), pa.array(rank[best].astype(np.int32)), pa.array(known[best] & _LOW), pa.array(counts[best])],
        ["item", "rank", "other", "sets"])


def top_companions(rows: DataFrame, group: str, item: str, top: int) -> DataFrame:
    """Per ``item``, the ``top`` other items that share the most ``group`` values with it.

    Returns ``item``, rank (from 1), companion and sets, the number of groups that hold both. Ties go to the
    smaller companion. Repeated rows count once, and rows without an item or group not at all. Large
    groups are paired in blocks, so that no task has all pairs of one.
    """
    rows = rows.select(group, item).where(F.col(group).isNotNull() & F.col(item).isNotNull())
    names = store(dense_key(rows.select(item).distinct(), "number", [item], unique_order=True))
    numbers = F.broadcast(names) if names.count() <= BROADCAST_ITEMS else names
    sets = store(rows.join(numbers, item).groupBy(group).agg(
        F.sort_array(F.collect_set(F.col("number").cast("int"))).alias("items")).where(F.size("items") > 1))
    pairs = sets.agg(F.sum(F.size("items").cast("double") * F.size("items"))).first()[0] or 0

    size = F.lit(ITEMS_PER_BLOCK)
    last = F.ceil(F.size("items") / size).cast("int") - 1
    blocks = sets.select(group, "items", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i")).select(
        group, "items", "i", F.explode(F.sequence(F.lit(0), "last")).alias("j"))
    halves = blocks.select(group, "i", "j", *(F.slice("items", F.col(k) * size + 1, size).alias(f"items_{k}") for k in "ij"))
    sent = halves.repartition(group, "i", "j").select(F.explode("items_i").alias("item"), F.col("items_j").alias("others"))
    found = sent.repartition(max(shuffle_partitions(rows.sparkSession), int(pairs / PAIRS_PER_TASK) + 1), "item").mapInArrow(
        lambda batches: _count_companions(batches, top), "item long, rank int, other long, sets long")
    return found.join(names.select(item, F.col("number").alias("item")), "item").join(
        names.select(F.col(item).alias("companion"), F.col("number").alias("other")), "other").select(
        item, "rank", "companion", "sets")
