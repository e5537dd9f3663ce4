"""Session-level helpers: where reliable checkpoints and job scratch data live.

Nothing here creates a SparkSession; callers own theirs. On a cluster the checkpoint folder must
be shared storage, so it is read from the session (``spark.checkpoint.dir``). Without one,
a local session uses a folder under the SQL warehouse, and a cluster session is refused: its
warehouse may lie on the driver's own disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it on the context if it is still unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path (not yet created) under the shared checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/stockyard-{purpose}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """``df`` computed once and written as Parquet to the shared folder; returns the written rows.

    Like a reliable checkpoint it cuts the plan, and no lost task can change the rows. It takes less space than one, and
    later steps read only the columns they need, several times as fast. ``rows_per_file``, if not 0, is the most rows of a
    file: a task reads a small file whole, however well its rows are compressed.
    """
    path = new_work_dir(df.sparkSession, "rows")
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_database(spark: SparkSession, prefix: str) -> str:
    """Create and return a catalog database with a fresh name, for a job's own output tables."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run jobs with one SQL setting changed; frames used later must be stored inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df, key: str):
    """``df`` spread over at least the cluster's default parallelism, hashing on ``key``.

    For inputs whose rows are expensive to process (whole documents, workbooks) but arrive in
    fewer partitions than there are cores; otherwise ``df`` is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
