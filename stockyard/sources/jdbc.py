"""Relational database tables through Spark's JDBC source.

A whole-table read splits into ``num_partitions`` parallel range queries over a numeric
column; a query read lets the database run the statement and streams its result. Writes go
through the same source with a batch size. Spark opens and closes its own connections per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_db_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                  num_partitions: int = 8, properties: dict[str, str] | None = None,
                  bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a whole table, in parallel ranges of ``partition_column`` when one is given.

    Without ``bounds`` the column's minimum and maximum are asked of the database first.
    """
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).options(**props)
    if partition_column:
        if bounds is None:
            row = (
                spark.read.format("jdbc").option("url", url).options(**props)
                .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
                .load().first()
            )
            bounds = (row[0], row[1]) if row and row[0] is not None else (0, 0)
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(int(bounds[1]) + 1))
            .option("numPartitions", str(num_partitions))
        )
    return reader.option("dbtable", table).load()


def read_db_query(spark: SparkSession, url: str, query: str,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of ``query``, which the database itself runs."""
    return (
        spark.read.format("jdbc").option("url", url).options(**dict(properties or {}))
        .option("query", query).load()
    )


def write_db_table(df: DataFrame, url: str, table: str, mode: str = "append",
                   properties: dict[str, str] | None = None, batch_size: int = 10_000) -> DataFrame:
    """Save ``df`` to a database table (append, overwrite or errorifexists) and pass it on."""
    (
        df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
        .option("batchsize", str(batch_size)).options(**dict(properties or {})).save()
    )
    return df
