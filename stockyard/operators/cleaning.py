"""Row cleaning: projections, dropping incomplete rows, deduplication and row positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.missing import any_missing
from stockyard.operators.ordering import dense_key


def project_columns(df: DataFrame, columns: list[str] | dict[str, str | Column]) -> DataFrame:
    """Pick, order and optionally rename or compute columns (``{new_name: source}``)."""
    if isinstance(columns, dict):
        return df.select(*[
            (F.col(src) if isinstance(src, str) else src).alias(name) for name, src in columns.items()
        ])
    return df.select(*columns)


def drop_missing(df: DataFrame, columns: list[str] | None = None,
                 tokens: list[str] | None = None) -> DataFrame:
    """Drop rows with a missing value (null, NaN or a missing token) in any of ``columns``."""
    return df.where(~any_missing(df, columns, tokens))


def drop_duplicates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep one of each set of rows equal over ``columns`` (all by default).

    Null equals null and NaN equals NaN. Spark combines duplicates map-side before the shuffle,
    so a group holding a large share of the rows is reduced before it reaches one task.
    """
    return df.dropDuplicates(columns) if columns else df.dropDuplicates()


def with_row_position(df: DataFrame, order: list[str | Column], name: str = "index",
                      stable_input: bool = False) -> DataFrame:
    """Prepend ``name``: each row's 0-based position in ``order``, computed without one task.

    Added before rows are dropped, the positions of the survivors keep their original values.
    ``stable_input`` declares that ``df`` is read straight from files or a checkpoint.
    """
    keyed = dense_key(df, name, order, first=0, stable_input=stable_input)
    return keyed.select(name, *df.columns)
