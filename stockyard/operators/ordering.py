"""Order-dependent operators that stay distributed.

A global ``row_number()`` or an unpartitioned window runs in one task. Instead, rows are
range-partitioned on the order columns (a tie-breaking column splits large groups of equal rows
over several ranges), sorted within each range, and given their position inside the range. The
result is stored on shared storage, because range bounds are sampled and a recomputation
could draw different ones. Per-range row counts, one small row per range, then give each range
its offset. The number of ranges grows with the rows, so that the memory of a task does not.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import store

RANGE_ID = "__range_id"
RANGE_POS = "__range_pos"
ROWS_PER_RANGE = 250_000  # on average; each range is sorted in one task
_TIE = "__tie"
_LOCAL_BITS = (1 << 33) - 1


def _sort_exprs(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def tie_breaker() -> Column:
    """The input position of a row in blocks of 1024: enough to split many equal rows over ranges.

    A number of its own for every row would hardly compress, and so take a good part of the shuffle.
    """
    return F.shiftright(F.monotonically_increasing_id(), 10)


def ordered_ranges(df: DataFrame, order: list[str | Column], num_ranges: int | None = None,
                   split_ties: bool = True, stable_input: bool = False) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``; add the range id and position in range.

    Returns a stored frame with two extra columns, ``RANGE_ID`` and ``RANGE_POS``, so that
    ``(RANGE_ID, RANGE_POS)`` ascending is the global order of ``order``. With ``split_ties`` a
    tie breaker joins the sort key, so any number of equal rows can spread over ranges.

    That column numbers rows in their input order, which is only reproducible when the input
    is read from files or a checkpoint: rows coming out of a shuffle can arrive in another order
    when a lost task is recomputed. Unless the caller declares ``stable_input``, the input is
    therefore stored first. That also spares computing it again to count it and to sample its ranges. It is stored in
    small files, since a task that deals rows to many ranges holds all rows it reads.
    """
    if not stable_input:
        df = store(df, rows_per_file=ROWS_PER_RANGE)
    n = num_ranges or max(1, ceil(df.count() / ROWS_PER_RANGE))
    keys = _sort_exprs(order)
    if split_ties:
        df = df.withColumn(_TIE, tie_breaker())
        keys = keys + [F.col(_TIE)]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(RANGE_ID, F.spark_partition_id())
        .withColumn(RANGE_POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
    )
    if split_ties:
        ranged = ranged.drop(_TIE)
    return store(ranged)


def range_offsets(ranged: DataFrame, weight: Column | None = None) -> list[tuple[int, int, int]]:
    """(range id, rows or weight before the range, rows or weight in it) for non-empty ranges.

    Collects one row per range: bounded by the number of ranges, not by the data.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    rows = ranged.groupBy(RANGE_ID).agg(measure.alias("n")).collect()
    out, total = [], 0
    for r in sorted(rows, key=lambda r: r[RANGE_ID]):
        n = int(r["n"] or 0)
        out.append((int(r[RANGE_ID]), total, n))
        total += n
    return out


def _offset_frame(ranged: DataFrame, offsets: list[tuple[int, int, int]]) -> DataFrame:
    spark = ranged.sparkSession
    data = [(rid, before) for rid, before, _ in offsets] or [(0, 0)]
    return spark.createDataFrame(data, f"{RANGE_ID} int, __before long")


def dense_key(df: DataFrame, key: str, order: list[str | Column], start_after: int = 0,
              first: int = 1, num_ranges: int | None = None, unique_order: bool = False,
              stable_input: bool = False) -> DataFrame:
    """Add ``key`` numbering the rows ``start_after + first``, ... without gaps in ``order``.

    Equal rows under ``order`` take consecutive numbers in an unspecified order. The key column
    is appended last. ``first`` = 0 gives 0-based positions. ``unique_order`` declares that no
    two rows are equal under ``order`` (no tie-breaker needed); ``stable_input`` that ``df`` is
    read from files or a checkpoint (see ``ordered_ranges``).
    """
    ranged = ordered_ranges(df, order, num_ranges, split_ties=not unique_order,
                            stable_input=stable_input)
    offsets = range_offsets(ranged)
    table = F.broadcast(_offset_frame(ranged, offsets))
    base = int(start_after) + int(first)
    keyed = ranged.join(table, RANGE_ID, "left").withColumn(
        key, (F.lit(base) + F.col("__before") + F.col(RANGE_POS)).cast("long")
    )
    return keyed.select(*df.columns, key)


def lag_in_key(df: DataFrame, keys: list[str], order: str, values: list[str],
               prefix: str = "prev_", num_ranges: int | None = None) -> DataFrame:
    """For each row, ``values`` of the previous row with the same ``keys`` in ``order``.

    The previous row's values come back as ``prefix + value`` columns, null for the first row
    of a key, plus ``prefix + 'exists'``. A hot key is split over several ranges, so no task
    holds more than one range of rows: the window runs per range, and the first row of each
    range takes its predecessor from the last row of the previous non-empty range.
    """
    carried = keys + values
    ranged = ordered_ranges(df, keys + [order], num_ranges, split_ties=False)
    w = Window.partitionBy(RANGE_ID).orderBy(RANGE_POS)
    lagged = ranged.select(
        "*", *[F.lag(F.col(c)).over(w).alias(f"__in_{c}") for c in carried]
    )
    last_rows = (
        ranged.groupBy(RANGE_ID)
        .agg(F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(RANGE_POS)).alias("last"))
        .collect()
    )
    last_rows = sorted(last_rows, key=lambda r: r[RANGE_ID])
    boundary = []
    for prev, cur in zip(last_rows, last_rows[1:]):
        boundary.append((cur[RANGE_ID], True, *[prev["last"][c] for c in carried]))
    spark = df.sparkSession
    schema = ", ".join(
        [f"{RANGE_ID} int", "__edge_present boolean"]
        + [f"`__edge_{c}` {df.schema[c].dataType.simpleString()}" for c in carried]
    )
    edges = F.broadcast(spark.createDataFrame(boundary, schema))
    joined = lagged.join(edges, RANGE_ID, "left")
    first_in_range = F.col(RANGE_POS) == 0
    prev_cols = {c: F.when(first_in_range, F.col(f"__edge_{c}")).otherwise(F.col(f"__in_{c}"))
                 for c in carried}
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & prev_cols[k].eqNullSafe(F.col(k))
    has_prev = same_key & F.when(
        first_in_range, F.coalesce(F.col("__edge_present"), F.lit(False))
    ).otherwise(F.lit(True))
    out = joined.select(
        *df.columns,
        *[F.when(has_prev, prev_cols[v]).alias(prefix + v) for v in values],
        has_prev.alias(prefix + "exists"),
    )
    return out


def lag_with_hot_keys(df: DataFrame, key: str, order: str, values: list[str], hot: list,
                      prefix: str = "prev_") -> DataFrame:
    """``lag_in_key`` for one key column, of which only the ``hot`` keys are too large for one task.

    Rows of all other keys, null among them, take a plain window: one shuffle and no checkpoint.
    """
    w = Window.partitionBy(key).orderBy(order)

    def plain(rows: DataFrame) -> DataFrame:
        return rows.select("*", *[F.lag(v).over(w).alias(prefix + v) for v in values],
                           (F.row_number().over(w) > 1).alias(prefix + "exists"))

    if not hot:
        return plain(df)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    return plain(df.where(~is_hot)).unionByName(lag_in_key(df.where(is_hot), [key], order, values, prefix))
