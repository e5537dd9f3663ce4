"""Missing values as the retail export means them.

A value is missing when it is null, NaN in a floating-point column, or - in a text column - one
of the export's missing-value tokens below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values that mean "missing" in the export (the common CSV missing-value tokens), including
# the empty string.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def is_missing(col: str | Column, data_type: T.DataType, tokens: list[str] | None = None) -> Column:
    """True when the value is null, NaN (floating types) or a missing token (string types)."""
    c = F.col(col) if isinstance(col, str) else col
    tokens = MISSING_TOKENS if tokens is None else tokens
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(data_type, T.StringType) and tokens:
        return c.isNull() | c.isin(tokens)
    return c.isNull()


def missing_flags(df: DataFrame, columns: list[str] | None = None,
                  tokens: list[str] | None = None) -> dict[str, Column]:
    """One ``is_missing`` expression per column of ``df``."""
    names = columns or df.columns
    return {name: is_missing(name, df.schema[name].dataType, tokens) for name in names}


def any_missing(df: DataFrame, columns: list[str] | None = None,
                tokens: list[str] | None = None) -> Column:
    flags = list(missing_flags(df, columns, tokens).values())
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def nan_to_null(col: str | Column) -> Column:
    """A floating-point column with NaN turned into null, so statistics skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def exact_line_value(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """``line_value`` as a decimal, for sums that decide which rows a report lists.

    Exact for prices under a billion with up to nine decimals; values of other prices are rounded to nine
    decimals. An infinite price counts as missing, as does a value of 30 digits or more.
    """
    p = nan_to_null(price)
    exact = p.try_cast("decimal(18,9)")
    return F.when(exact.cast("double") == p, F.col(quantity).cast("decimal(19,0)") * exact).otherwise(
        (F.col(quantity).cast("double") * p).try_cast("decimal(38,9)"))


def line_value(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Quantity times unit price as a double; null when either is null or NaN."""
    q = F.col(quantity).cast("double")
    p = nan_to_null(price)
    return q * p
