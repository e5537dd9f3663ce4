"""The retail export job: load, keep a raw copy, clean, validate, convert, write keyed tables.

Steps, in order:

1. Save the input unchanged as the raw-copy table.
2. Drop rows with a missing value in any of the eight data columns (null, NaN, or a missing
   token); optionally number rows first (``position_col``), as the job's first release did.
3. Reduce exact repeats over the eight columns to one row.
4. Gate: fail if a missing value or a repeated row remains.
5. InvoiceDate text to a zone-less timestamp (unparseable text fails the job); CustomerID to
   the text Python prints for the number (``17850.0``).
6. Write ``products`` (distinct code, description, price), ``customers`` (distinct customer
   and country) and ``sales_transactions`` (five columns of every line) with dense surrogate
   keys that continue after the target's highest key, each key checked unique and non-null
   before its write.
7. Report the cleaned table's shape.

The cleaned rows feed the gate and four sinks, so they are stored once as files. Missing
values, dates that do not parse and the table's shape are observed while they are stored. The gate on repeats
compares row hashes, and shuffles only rows that share one. It sees dates and customers as they were written;
both are converted before the rows are stored, since parsing a date costs more than storing it.

With ``position_col`` set, the position column is unique on every row, so steps 3 and the
repeat check of step 4 cannot remove or find anything; they are skipped rather than run as a
full shuffle that does nothing, and repeated lines reach the sales table, as in the job's first release.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.datetimes import parse_datetime, wall_clock_timestamp
from stockyard.functions.text import float_to_string
from stockyard.operators.cleaning import drop_duplicates, drop_missing, with_row_position
from stockyard.operators.ordering import dense_key
from stockyard.operators.quality import (
    require_no_duplicates,
    require_no_missing,
    require_primary_key,
    small_pieces,
    store_complete,
    table_shape,
)
from stockyard.schemas import RETAIL_FIELDS
from stockyard.session import checkpoint_root, new_database
from stockyard.sources.catalog import TableExistsError, max_key, qualified, table_exists, write_table
from stockyard.sources.files import load_table
from stockyard.sources.json_feeds import read_json_documents_with_rejects
from stockyard.sources.workbooks import read_workbooks

INVOICE_DATE_PATTERN = "M/d/yyyy H:mm"

log = logging.getLogger(__name__)

RAW_COPY_TABLE = "raw_online_retail"

# The three keyed output tables: (table, key column, columns, distinct rows, key order).
PRODUCTS = ("products", "product_id", ["StockCode", "Description", "UnitPrice"], True,
            ["StockCode", "Description", "UnitPrice"])
CUSTOMERS = ("customers", "customer_id", ["CustomerID", "Country"], True,
             ["CustomerID", "Country"])
SALES = ("sales_transactions", "order_id",
         ["InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID"], False,
         ["InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID"])
OUTPUT_TABLES = [PRODUCTS, CUSTOMERS, SALES]


def _dedupe_lines(raw: DataFrame, fields: list[str], position_col: str | None,
                  position_order: str, stable_input: bool = False) -> DataFrame:
    """Steps 2-3 on the export's own text: complete rows, then one row per exact repeat."""
    df = raw
    keep = list(fields)
    if position_col:
        df = with_row_position(df.select(position_order, *fields), [position_order], position_col,
                               stable_input=stable_input)
        keep = [position_col] + keep
    df = drop_missing(df.select(*keep), fields)
    if not position_col:
        df = drop_duplicates(df, fields)
    return df


def _dedupe_records(records: DataFrame, fields: list[str], date_parser=None) -> DataFrame:
    """Feeds and workbooks: complete records, wall-clock InvoiceDate, then one row per repeat."""
    df = drop_missing(records.select(*fields), fields)
    if dict(df.dtypes).get("InvoiceDate") == "string":
        parser = date_parser or wall_clock_timestamp
        df = df.withColumn("InvoiceDate", parser(F.col("InvoiceDate")))
    return drop_duplicates(df, fields)


def clean_retail_lines(raw: DataFrame, fields: list[str] = RETAIL_FIELDS,
                       position_col: str | None = None, position_order: str = "line_no",
                       date_pattern: str | None = INVOICE_DATE_PATTERN) -> DataFrame:
    """Steps 2, 3 and 5: the cleaned and converted lines (lazy, not yet materialised).

    Returns the eight ``fields`` (with ``position_col`` first when given).
    """
    return convert_retail_types(_dedupe_lines(raw, fields, position_col, position_order), date_pattern)


def convert_retail_types(df: DataFrame, date_pattern: str | None = INVOICE_DATE_PATTERN) -> DataFrame:
    """InvoiceDate text to timestamp_ntz (if still text) and CustomerID number to its text."""
    if dict(df.dtypes).get("InvoiceDate") == "string":
        df = parse_datetime(df, "InvoiceDate", date_pattern)
    if dict(df.dtypes).get("CustomerID") in ("double", "float"):
        df = df.withColumn("CustomerID", float_to_string("CustomerID"))
    return df


def clean_retail_records(records: DataFrame, fields: list[str] = RETAIL_FIELDS,
                         date_parser=None) -> DataFrame:
    """Cleaning for records from feeds or workbooks, whose InvoiceDate may carry an offset.

    Incomplete records are dropped, InvoiceDate becomes its wall-clock timestamp (text through
    ``date_parser``), then repeats over the eight converted fields are reduced to one - across
    documents too - and CustomerID becomes text.
    """
    return convert_retail_types(_dedupe_records(records, fields, date_parser))


def store_converted(lines: DataFrame, date_pattern: str | None = INVOICE_DATE_PATTERN,
                    check_repeats: bool = True) -> tuple[DataFrame, dict]:
    """Steps 4 and 5: convert ``lines``, store them once, and fail on a missing value, a date that does not parse or
    a row that is repeated as it was written. Returns the stored lines and what ``store_complete`` observed.
    """
    written = {c: f"__written_{c}" for c in ("InvoiceDate", "CustomerID")}
    both = convert_retail_types(lines.withColumns({kept: F.col(c) for c, kept in written.items()}), date_pattern)
    stored, seen = store_complete(both, RETAIL_FIELDS)
    if check_repeats:
        require_no_duplicates(stored.select(*(F.col(written.get(c, c)).alias(c) for c in RETAIL_FIELDS)), stored=True)
    return stored.select(*lines.columns), seen


def validate_clean(df: DataFrame, fields: list[str] = RETAIL_FIELDS,
                   check_repeats: bool = True) -> DataFrame:
    """Step 4 gate: no missing cell and (unless skipped) no repeated row over ``fields``."""
    require_no_missing(df, fields)
    if check_repeats:
        require_no_duplicates(df, fields)
    return df


def keyed_table(df: DataFrame, key: str, columns: list[str], distinct: bool, order: list[str],
                start_after: int = 0, stable_input: bool = False) -> DataFrame:
    """Project ``columns`` (distinct rows if asked) and prepend a dense key in ``order``.

    Distinct rows ordered by all their columns have no ties; otherwise ``stable_input`` says
    whether ``df`` is read from files or a checkpoint. Distinct rows are stored before they are numbered:
    counting them, sampling their order and dealing them to ranges would each look for them again.
    """
    projected = df.select(*columns)
    if distinct:
        projected = projected.distinct()
    no_ties = distinct and set(order) == set(columns)
    keyed = dense_key(projected, key, order, start_after=start_after, unique_order=no_ties,
                      stable_input=stable_input and not distinct)
    return keyed.select(key, *columns)


def write_keyed_table(spark: SparkSession, df: DataFrame, spec: tuple, database: str,
                      mode: str = "append", stable_input: bool = False) -> DataFrame:
    """Key a projection of ``df`` after the target's highest key, check the key, write it."""
    table, key, columns, distinct, order = spec
    start = max_key(spark, table, key, database) if mode == "append" else 0
    keyed = keyed_table(df, key, columns, distinct, order, start, stable_input=stable_input)
    require_primary_key(keyed, key)
    write_table(keyed, table, database, mode)
    return spark.table(qualified(table, database))


@dataclass
class RetailJobResult:
    clean: DataFrame
    shape: DataFrame
    database: str


def run_retail_job(spark: SparkSession, raw: DataFrame, database: str, mode: str = "append",
                   position_col: str | None = None, date_pattern: str | None = INVOICE_DATE_PATTERN,
                   raw_copy: bool = True, rejected: DataFrame | None = None,
                   records: bool = False) -> RetailJobResult:
    """Run the whole job on ``raw`` into catalog ``database``; see the module docstring.

    With ``records`` the input comes from feeds or workbooks (see ``clean_retail_records``);
    ``rejected`` documents, if given, are kept aside in table ``rejected_documents``.
    """
    checkpoint_root(spark)
    targets = [spec[0] for spec in OUTPUT_TABLES] + [RAW_COPY_TABLE] * raw_copy + ["rejected_documents"] * (rejected is not None)
    if mode == "fail" and (there := [t for t in targets if table_exists(spark, t, database)]):
        raise TableExistsError(f"tables already exist in {database}: {', '.join(there)}")
    with ThreadPoolExecutor(max_workers=len(OUTPUT_TABLES) + 1) as pool:
        pending = []
        if raw_copy:
            pending.append(pool.submit(write_table, raw, RAW_COPY_TABLE, database, mode))
        if records:
            deduped = _dedupe_records(raw, RETAIL_FIELDS)
        else:
            # Row positions are numbered here; that shuffles every line, from small pieces.
            with small_pieces(spark):
                deduped = _dedupe_lines(raw, RETAIL_FIELDS, position_col, "line_no")
        # Stored once for the gate and the sinks. A missing value, or a date that does not parse, fails
        # here, before any keyed table is written.
        clean, seen = store_converted(deduped, date_pattern, check_repeats=position_col is None)
        # The sinks are independent jobs over the staged rows; submitting them together lets their
        # stages share the cluster instead of running one after another.
        # ``clean`` is a projection of stored rows, so its row order is reproducible
        # Distinct rows and keys are held in memory, so all of them run in small pieces; the setting is
        # the session's, so it is changed once for all threads.
        with small_pieces(spark):
            pending += [pool.submit(write_keyed_table, spark, clean, spec, database, mode, True)
                        for spec in OUTPUT_TABLES]
            if rejected is not None:
                pending.append(pool.submit(write_table, rejected, "rejected_documents", database, mode))
            for job in pending:
                job.result()
    shape = spark.createDataFrame([(seen["rows"], len(clean.columns))], "rows bigint, columns int")
    log.info("retail job wrote %s: cleaned table has %d rows and %d columns", database, seen["rows"], len(clean.columns))
    return RetailJobResult(clean=clean, shape=shape, database=database)


# --- entry points over a folder of tables -----------------------------------------------------

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "retail_raw")


def retail_etl_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job into a fresh database; return the cleaned lines (eight columns)."""
    result = run_retail_job(spark, _raw(spark, tables_dir), new_database(spark, "retail"))
    return result.clean


def retail_etl_positional_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job as first released: a 0-based ``index`` in line order survives the cleaning."""
    result = run_retail_job(spark, _raw(spark, tables_dir), new_database(spark, "retail"),
                            position_col="index")
    return result.clean


def _table_after_job(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    result = run_retail_job(spark, _raw(spark, tables_dir), new_database(spark, "retail"))
    return spark.table(qualified(table, result.database))


def retail_products_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job into a fresh database; return its products table (distinct code,
    description and price with a dense product_id)."""
    return _table_after_job(spark, tables_dir, "products")


def retail_customers_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job into a fresh database; return its customers table (distinct customer text
    and country with a dense customer_id)."""
    return _table_after_job(spark, tables_dir, "customers")


def retail_sales_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job into a fresh database; return its sales_transactions table (five columns of
    every cleaned line, repeats kept, with a dense order_id)."""
    return _table_after_job(spark, tables_dir, "sales_transactions")


def retail_etl_rerun_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two complete runs in append mode into one database; the products table afterwards."""
    database = new_database(spark, "retail")
    raw = _raw(spark, tables_dir)
    run_retail_job(spark, raw, database)
    run_retail_job(spark, raw, database)
    return spark.table(qualified("products", database))


def retail_clean_shape_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the cleaned table, as the job reports when it ends."""
    checkpoint_root(spark)
    shape = table_shape(clean_retail_lines(_raw(spark, tables_dir)))
    with small_pieces(spark):
        return shape.checkpoint()


def retail_stockcode_conflicts(clean: DataFrame) -> DataFrame:
    """Stock codes with two or more distinct (Description, UnitPrice) product rows."""
    products = clean.select("StockCode", "Description", "UnitPrice").distinct()
    return products.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("product_rows"),
        F.count_distinct("Description").alias("descriptions"),
        F.count_distinct("UnitPrice").alias("prices"),
    ).where(F.col("product_rows") >= 2)


def retail_stockcode_conflicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes with two or more distinct (Description, UnitPrice) product rows; reads the
    Parquet tables under ``tables_dir``.
    """
    return retail_stockcode_conflicts(clean_retail_lines(_raw(spark, tables_dir)))


def retail_customer_country_conflicts(clean: DataFrame) -> DataFrame:
    """Customers (as text) recorded with two or more distinct Country texts."""
    pairs = clean.select(F.col("CustomerID").alias("customer_id"), "Country").distinct()
    return pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("countries")).where(
        F.col("countries") >= 2)


def retail_customer_country_conflicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers (as text) recorded with two or more distinct Country texts; reads the Parquet
    tables under ``tables_dir``.
    """
    return retail_customer_country_conflicts(clean_retail_lines(_raw(spark, tables_dir)))


def retail_etl_from_json_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job fed by the JSON feed files; unparseable documents are kept aside by id."""
    docs = load_table(spark, tables_dir, "retail_json_docs")
    records, rejected = read_json_documents_with_rejects(docs)
    result = run_retail_job(spark, records, new_database(spark, "retail"), raw_copy=False,
                            rejected=rejected, records=True)
    return result.clean


def retail_etl_from_workbooks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job fed by the first worksheet of every Excel workbook."""
    rows = read_workbooks(load_table(spark, tables_dir, "retail_workbooks"))
    result = run_retail_job(spark, rows, new_database(spark, "retail"), raw_copy=False,
                            records=True)
    return result.clean
