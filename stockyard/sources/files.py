"""Parquet tables and CSV exports.

``load_table`` reads one Parquet table of a folder and casts it to its declared schema, selecting
only the declared columns so that Parquet column pruning and filter pushdown apply to every
query built on it.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.missing import MISSING_TOKENS
from stockyard.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, each cast to its declared type."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` typed by its declared schema (if it has one)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLES.get(name)
    return cast_to_schema(df, schema) if schema is not None else df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    missing_tokens: list[str] | None = None,
    multi_line: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header into ``schema``, treating missing-value tokens as null.

    Every column is read as text first; a text field equal to one of ``missing_tokens`` (the
    export's tokens by default) becomes null, and only then is it cast, so a token never fails a
    numeric cast. A double that reads as NaN also becomes null. Quotes are escaped by doubling.
    ``multi_line`` keeps quoted line breaks inside a field; it makes each file one split, so
    exports should come as many files. Further reader options pass through to Spark.
    """
    tokens = MISSING_TOKENS if missing_tokens is None else list(missing_tokens)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    reader = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if tokens:
            c = F.when(c.isin(tokens), F.lit(None)).otherwise(c)
        if not isinstance(field.dataType, T.StringType):
            c = c.cast(field.dataType)
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


#: How numbers are written in CSV text.
_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|Infinity)$"


def read_csv_inferred(spark: SparkSession, path: str, missing_tokens: list[str] | None = None,
                      multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with a header, giving each column the type that fits all of its values.

    A column is ``bigint`` if all its values are whole numbers and none is missing, ``double`` if all
    that are present are numbers or none is present, and else ``string``. One pass over the files
    decides. Returns the typed rows, and per column its position from 1, column_name, inferred_type and
    number of missing values.
    """
    tokens = MISSING_TOKENS if missing_tokens is None else list(missing_tokens)
    text = spark.read.options(header=True, escape='"', multiLine=multi_line, mode="FAILFAST").csv(path)
    present = {c: F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")) for c in text.columns}
    found = text.agg(F.count(F.lit(1)), *chain.from_iterable((
        F.count(v), F.count_if(v.rlike(_WHOLE) & v.try_cast("bigint").isNotNull()), F.count_if(v.rlike(_NUMBER)))
        for v in present.values())).first()
    columns, report = [], []
    for i, (name, value) in enumerate(present.items()):
        filled, whole, numbers = found[1 + 3 * i:4 + 3 * i]
        kind = "bigint" if 0 < whole == found[0] else "double" if numbers == filled else "string"
        columns.append(value.cast(kind).alias(name))
        report.append((i + 1, name, kind, found[0] - filled))
    return text.select(*columns), spark.createDataFrame(
        report, "position int, column_name string, inferred_type string, missing bigint")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 500_000) -> None:
    """Write CSV with a header: text kept exactly (no trimming), quotes doubled, null as empty.

    Files with quoted line breaks cannot be split by readers, so no file gets more than ``rows_per_file`` rows.
    """
    (
        df.write.mode(mode)
        .option("maxRecordsPerFile", rows_per_file)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
