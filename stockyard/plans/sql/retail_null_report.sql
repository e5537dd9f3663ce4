-- Missing values per column of the raw export.
SELECT * FROM (
  SELECT 'line_no' AS column_name, COUNT(*) FILTER (WHERE line_no IS NULL) AS missing_count FROM retail_raw
UNION ALL
  SELECT 'InvoiceNo' AS column_name, COUNT(*) FILTER (WHERE (InvoiceNo IS NULL OR InvoiceNo IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS missing_count FROM retail_raw
UNION ALL
  SELECT 'StockCode' AS column_name, COUNT(*) FILTER (WHERE (StockCode IS NULL OR StockCode IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS missing_count FROM retail_raw
UNION ALL
  SELECT 'Description' AS column_name, COUNT(*) FILTER (WHERE (Description IS NULL OR Description IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS missing_count FROM retail_raw
UNION ALL
  SELECT 'Quantity' AS column_name, COUNT(*) FILTER (WHERE Quantity IS NULL) AS missing_count FROM retail_raw
UNION ALL
  SELECT 'InvoiceDate' AS column_name, COUNT(*) FILTER (WHERE (InvoiceDate IS NULL OR InvoiceDate IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS missing_count FROM retail_raw
UNION ALL
  SELECT 'UnitPrice' AS column_name, COUNT(*) FILTER (WHERE (UnitPrice IS NULL OR (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice)))) AS missing_count FROM retail_raw
UNION ALL
  SELECT 'CustomerID' AS column_name, COUNT(*) FILTER (WHERE (CustomerID IS NULL OR (NOT ISFINITE(CustomerID) AND NOT ISINF(CustomerID)))) AS missing_count FROM retail_raw
UNION ALL
  SELECT 'Country' AS column_name, COUNT(*) FILTER (WHERE (Country IS NULL OR Country IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS missing_count FROM retail_raw
)
