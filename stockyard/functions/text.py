"""Rendering numbers as text, inside Spark, in plain notation however large they are.

Spark's cast of a double to text follows Java (``1.2345678E7``, ``1.0E-4``, ``NaN``). Python
writes plain notation for 1e-4 <= |x| < 1e16 (``12345678.0``, ``0.0001``) and ``1.5e-05``, ``inf``,
``nan`` outside it. Identifiers stored as doubles must stay plain, so larger numbers do too. The expression below takes the digits and exponent of
Spark's text and re-assembles them in Python's notation, so it stays a JVM expression. Java 17
prints a few doubles with one more digit than the shortest form (2e23 as 1.9999999999999998E23);
those keep Java's digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def float_to_string(col: str | Column, missing: str | None = "nan") -> Column:
    """Text of a double in plain notation (below 1e-4 as Python prints it); ``missing`` for null and NaN (None keeps null)."""
    x = F.col(col) if isinstance(col, str) else col
    s = x.cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_extract(s, _SCI, 3)
    exp = F.regexp_extract(s, _SCI, 4)
    e = F.when(exp == "", F.lit(0)).otherwise(exp.cast("int"))
    frac_trim = F.regexp_replace(frac, "0+$", "")
    digits = F.concat(lead, frac_trim)
    n = F.length(digits)
    # plain notation for 0 <= e: digits with the point after e + 1 of them
    whole = n <= e + 1
    int_part = F.when(whole, F.concat(digits, F.repeat(F.lit("0"), e + 1 - n)))\
        .otherwise(digits.substr(F.lit(1), e + 1))
    frac_part = F.when(whole, F.lit("0")).otherwise(digits.substr(e + 2, n))
    plain_pos = F.concat(sign, int_part, F.lit("."), frac_part)
    plain_neg = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    mantissa = F.when(F.length(frac_trim) > 0, F.concat(lead, F.lit("."), frac_trim)).otherwise(lead)
    sci = F.concat(
        sign, mantissa, F.lit("e-"),
        F.when(F.abs(e) < 10, F.concat(F.lit("0"), F.abs(e).cast("string")))
        .otherwise(F.abs(e).cast("string")),
    )
    is_sci = F.length(exp) > 0
    python_style = (
        F.when(~is_sci, s)
        .when(e >= -4, F.when(e >= 0, plain_pos).otherwise(plain_neg))
        .otherwise(sci)
    )
    special = (
        F.when(F.isnan(x), F.lit(missing))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
    )
    # between these bounds Spark's own text is plain, which spares most numbers the search for an exponent
    out = F.when(x.isNull(), F.lit(missing)).when((F.abs(x) >= 1e-3) & (F.abs(x) < 1e7), s).when(
        F.isnan(x) | (F.abs(x) == float("inf")), special
    ).otherwise(python_style)
    return out
