"""Date-time parsing that fails loudly and keeps wall-clock time.

``parse_datetime`` turns text into a zone-less timestamp with a given pattern, or - without one -
with the first pattern of a short list that reads all of the column's values. Text that does not parse fails the job (ANSI parsing raises).

``wall_clock_timestamp`` reads ISO-8601 text with an offset (``Z``, ``+hh:mm``) and keeps the
date and time as written, dropping the offset without converting to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns tried, in order, when none is given: US month-first forms, then ISO forms.
CANDIDATE_PATTERNS = [
    "M/d/yyyy H:mm",
    "M/d/yyyy H:mm:ss",
    "M/d/yyyy",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd",
]

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
_OFFSET = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def guess_pattern(df: DataFrame, column: str) -> str:
    """The first candidate pattern that reads every non-null value of the column."""
    value = F.col(column)
    unread = df.agg(*[
        F.count_if(value.isNotNull() & F.try_to_timestamp(value, F.lit(p)).isNull()).alias(str(i))
        for i, p in enumerate(CANDIDATE_PATTERNS)]).first()
    for i, pattern in enumerate(CANDIDATE_PATTERNS):
        if not unread[str(i)]:
            return pattern
    raise ValueError(f"no known date pattern reads all of column {column!r}")


def parse_timestamp(col: str | Column, pattern: str) -> Column:
    """Text to timestamp_ntz with ``pattern``; unparseable non-null text fails the job.

    The failure does not depend on ANSI mode: with it the parse itself raises, without it the
    null result of non-null text raises.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.to_timestamp_ntz(c, F.lit(pattern))
    bad = c.isNotNull() & parsed.isNull()
    message = F.concat(F.lit(f"text does not match {pattern}: "), c)
    return F.when(bad, F.raise_error(message).cast("timestamp_ntz")).otherwise(parsed)


def parse_datetime(df: DataFrame, column: str, pattern: str | None = None) -> DataFrame:
    """Replace a text column by its timestamp_ntz value, in place."""
    fmt = pattern or guess_pattern(df, column)
    return df.withColumn(column, parse_timestamp(column, fmt))


def wall_clock_timestamp(col: str | Column) -> Column:
    """ISO-8601 text with or without an offset to timestamp_ntz, keeping the written wall clock.

    ``2020-01-01T10:00:00+02:00`` gives 2020-01-01 10:00:00. Non-null text that is not an ISO
    date-time fails the job with an error naming the text.
    """
    c = F.col(col) if isinstance(col, str) else col
    local = F.regexp_replace(c, _OFFSET, "")
    parsed = local.try_cast("timestamp_ntz")
    bad = c.isNotNull() & (~c.rlike(_ISO) | parsed.isNull())
    return F.when(bad, F.raise_error(F.concat(F.lit("not an ISO date-time: "), c)).cast("timestamp_ntz"))\
        .otherwise(parsed)
