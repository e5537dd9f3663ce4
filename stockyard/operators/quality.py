"""Data-quality reports and the gates built on them.

Every check returns a report DataFrame (empty means the data passes), so it can be inspected,
stored or compared; a thin ``require_*`` gate raises ``ValueError`` when the report has a row.
Reports aggregate map-side before any shuffle, so a hot key or a large group of copies is
reduced to one row per task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.missing import missing_flags
from stockyard.session import checkpoint_root, session_setting, shuffle_partitions

BROADCAST_KEYS = 200_000  # single key values sent to every executor, at most
REPEATED_HASHES = 4_000_000  # hashes of repeated rows sent to every executor, at most; about 160 MB
SCAN_BYTES = "16m"  # of the files under rows to be deduplicated, per task: each task holds its distinct rows
DISTINCT_PARTITIONS = 1000  # of a shuffle that removes repeated rows, at least; small ones are merged again


class DataQualityError(ValueError):
    """A quality gate found rows that break its rule."""


def _require_empty(report: DataFrame, what: str) -> DataFrame:
    sample = report.limit(5).collect()
    if sample:
        raise DataQualityError(f"{what}: {[r.asDict() for r in sample]}")
    return report


# --- missing values ---------------------------------------------------------------------------

def null_report(df: DataFrame, columns: list[str] | None = None,
                tokens: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name`` and ``missing_count`` (null, NaN or missing token).

    One pass over the data: a single global aggregate of conditional counts, then unpivoted.
    """
    flags = missing_flags(df, columns, tokens)
    counts = df.agg(*[F.count_if(flag).alias(name) for name, flag in flags.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in flags)
    return counts.selectExpr(
        f"stack({len(flags)}, {stacked}) AS (column_name, missing_count)"
    ).select("column_name", F.col("missing_count").cast("long").alias("missing_count"))


def require_no_missing(df: DataFrame, columns: list[str] | None = None,
                       tokens: list[str] | None = None) -> DataFrame:
    """Raise if any cell of ``columns`` is missing; otherwise return ``df`` unchanged."""
    report = null_report(df, columns, tokens).where(F.col("missing_count") > 0)
    _require_empty(report, "missing values found")
    return df


@contextmanager
def small_pieces(spark: SparkSession) -> Iterator[None]:
    """Run jobs that remove repeated rows in pieces small enough for the memory of a task.

    Each task holds the distinct rows of its piece, so files are read, and rows shuffled, in many small pieces
    however large the table is. Adaptive execution merges shuffled pieces that turn out too small.
    """
    with (session_setting(spark, "spark.sql.files.maxPartitionBytes", SCAN_BYTES),
          session_setting(spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                          str(max(DISTINCT_PARTITIONS, shuffle_partitions(spark))))):
        yield


def store_complete(df: DataFrame, columns: list[str] | None = None, tokens: list[str] | None = None,
                   **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and raise if any cell of ``columns`` is missing; also return what was observed.

    The missing values, the number of ``rows`` and any further aggregate ``metrics`` are gathered while the rows
    are stored, so none of them needs a scan of its own. ``df`` often removes repeated rows, so it runs in small pieces.
    """
    checkpoint_root(df.sparkSession)
    flags, seen = missing_flags(df, columns, tokens), Observation()
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"), *(m.alias(name) for name, m in metrics.items()),
                          *(F.count_if(flag).alias(f"missing {name}") for name, flag in flags.items()))
    with small_pieces(df.sparkSession):
        stored = observed.checkpoint()
    found = seen.get
    if missing := {name: n for name in flags if (n := found[f"missing {name}"])}:
        raise DataQualityError(f"missing values found: {missing}")
    return stored, found


# --- repeated rows ----------------------------------------------------------------------------

def possible_repeats(df: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that may equal another row over ``columns``, found by shuffling only row hashes.

    Rows that share a hash by chance are among them; if more than ``REPEATED_HASHES`` hashes repeat, all rows are.
    ``df`` is read twice, so it should be stored.
    """
    checkpoint_root(df.sparkSession)
    row_hash = F.xxhash64(*columns)  # nulls, NaNs and both zeros hash as they compare
    hashes = df.select(row_hash.alias("__hash")).groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    with small_pieces(df.sparkSession):
        repeated = hashes.select("__hash").limit(REPEATED_HASHES + 1).checkpoint()
    if repeated.count() > REPEATED_HASHES:
        return df
    return df.withColumn("__hash", row_hash).join(F.broadcast(repeated), "__hash", "left_semi").drop("__hash")


def duplicate_report(df: DataFrame, columns: list[str] | None = None, stored: bool = False) -> DataFrame:
    """Each distinct row (over ``columns``) held by two or more rows, with ``copies``.

    Of ``stored`` rows, only those that may be repeated are shuffled (see ``possible_repeats``).
    """
    cols = columns or df.columns
    if stored:
        df = possible_repeats(df, cols)
    return (
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def require_no_duplicates(df: DataFrame, columns: list[str] | None = None, stored: bool = False) -> DataFrame:
    _require_empty(duplicate_report(df, columns, stored), "repeated rows found")
    return df


# --- shape ------------------------------------------------------------------------------------

def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (bigint) and ``columns`` (int) of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("rows").cast("long"), F.lit(len(df.columns)).cast("int").alias("columns"))


# --- keys and references ----------------------------------------------------------------------

def primary_key_report(df: DataFrame, key: str, table_name: str | None = None) -> DataFrame:
    """Key values that are null or held by two or more rows, with their ``occurrences``."""
    report = (
        df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
    )
    if table_name is not None:
        report = report.select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")
    return report


def broken_key_blocks(df: DataFrame, key: str) -> DataFrame:
    """Blocks of 64 consecutive whole-number keys in which a key is repeated, and the block of null keys.

    Each key sets one bit of its block, so a block without repeats has as many bits as rows. Keys numbered
    without gaps take one row per block to shuffle and hold, not one per key.
    """
    blocks = df.select(F.col(key).cast("long").alias("k")).groupBy(F.expr("shiftright(k, 6)").alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), F.expr("bit_or(shiftleft(1L, int(k & 63)))").alias("keys"))
    return blocks.where("block IS NULL OR rows > bit_count(keys)")


def require_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Raise unless ``key`` is present and unique in every row; otherwise return ``df``."""
    if isinstance(df.schema[key].dataType, T.IntegralType) and broken_key_blocks(df, key).isEmpty():
        return df
    _require_empty(primary_key_report(df, key), f"key {key!r} is null or repeated")
    return df


def foreign_key_report(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                       child_name: str | None = None) -> DataFrame:
    """Non-null child key values with no parent row, and the child ``rows`` holding each.

    Child keys are counted first (map-side combined), so a hot key is one row in the join.
    """
    counted = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("missing_key"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_col).alias("missing_key"))
    report = counted.join(parents, "missing_key", "left_anti")
    if child_name is not None:
        report = report.select(F.lit(child_name).alias("child"), "missing_key", "rows")
    return report


def require_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    _require_empty(foreign_key_report(child, child_col, parent, parent_col),
                   f"{child_col} values without a parent")
    return child


def mark_missing_parents(child: DataFrame, references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``child`` plus ``missing``: its non-null references without a parent row, as (column_name, missing_id).

    ``references`` lists (child column, parent frame, parent column). The values without a parent are
    found first, from one row per value; ``child`` itself is then only joined to those, and needs no
    shuffle unless they are very many.
    """
    checkpoint_root(child.sparkSession)
    marked, broken = child, []
    for i, (column, parent, key) in enumerate(references):
        lost = foreign_key_report(child, column, parent, key).select(
            F.col("missing_key").alias(column), F.lit(True).alias(f"__lost{i}")).checkpoint()
        marked = marked.join(F.broadcast(lost) if lost.count() <= BROADCAST_KEYS else lost, column, "left")
        broken.append(F.when(F.col(f"__lost{i}"), F.struct(F.lit(column).alias("column_name"), F.col(column).alias("missing_id"))))
    return marked.select(*child.columns, F.array_compact(F.array(*broken)).alias("missing"))
