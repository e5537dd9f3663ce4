"""Quality reports and numeric preparation over the raw retail export.

The null and duplicate reports are the evidence behind the job's validation gate; the outlier
filters and scalers prepare Quantity and UnitPrice for analysis, keeping every other column as
it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators.numeric import (
    outliers_iqr,
    outliers_iqr_approx,
    outliers_zscore,
    scale_minmax,
    scale_standard,
)
from stockyard.operators.quality import duplicate_report, null_report
from stockyard.schemas import RETAIL_FIELDS
from stockyard.sources.files import load_table

MEASURES = ["Quantity", "UnitPrice"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "retail_raw")


def retail_null_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw export (nine rows)."""
    return null_report(_raw(spark, tables_dir))


def retail_duplicate_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each whole line (line_no ignored) held by two or more rows, with its copies."""
    return duplicate_report(_raw(spark, tables_dir), RETAIL_FIELDS, stored=True)


def retail_outliers_zscore_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines whose Quantity and UnitPrice both lie under three sample deviations of their
    column means (a missing value drops the line)."""
    return outliers_zscore(_raw(spark, tables_dir), MEASURES, z_thresh=3.0)


def retail_outliers_iqr_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with no present Quantity or UnitPrice beyond 1.5 interquartile ranges of the
    exact quartiles (a missing value never drops a line)."""
    return outliers_iqr(_raw(spark, tables_dir), MEASURES, iqr_factor=1.5)


def retail_outliers_iqr_approx_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interquartile filter on Quantity and UnitPrice with approximate quartiles from one
    mergeable sketch pass, for columns too large for exact percentiles."""
    return outliers_iqr_approx(_raw(spark, tables_dir), MEASURES, iqr_factor=1.5)


def retail_scale_minmax_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with Quantity and UnitPrice rescaled linearly onto 0..1 (missing stays null)."""
    return scale_minmax(_raw(spark, tables_dir), MEASURES, (0.0, 1.0))


def retail_scale_standard_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with Quantity and UnitPrice standardised to zero mean and unit population
    deviation (missing stays null, a constant column becomes 0)."""
    return scale_standard(_raw(spark, tables_dir), MEASURES)
