"""stockyard: retail-sales and supply-chain data preparation and reporting on Apache Spark.

Every operator is a plain function from Spark DataFrames to a DataFrame, so Catalyst plans,
prunes and distributes the work. The package is organised by role:

* ``sources``   - readers and writers: Parquet tables, CSV exports, JSON feeds, Excel workbooks,
  JDBC tables and catalog tables with append / replace / fail-if-exists modes.
* ``functions`` - column expressions: missing-value tokens, date parsing, float-to-text,
  AES-GCM encryption.
* ``operators`` - table operators: cleaning, outlier filters and scalers, data-quality reports,
  dense surrogate keys, change-log application and audit history.
* ``plans``     - the jobs and reports built from them: the retail export job, retail reports and
  the supply-chain reports.
* ``streaming`` - the change log applied continuously with Structured Streaming.
"""

__version__ = "0.1.0"
