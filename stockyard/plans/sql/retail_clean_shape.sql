-- Rows and columns of the cleaned retail table.
WITH clean AS (
  SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity,
         STRPTIME(InvoiceDate, '%m/%d/%Y %H:%M') AS InvoiceDate, UnitPrice,
         CAST(CustomerID AS VARCHAR) AS CustomerID, Country
  FROM retail_raw
  WHERE NOT (InvoiceNo IS NULL OR InvoiceNo IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND NOT (StockCode IS NULL OR StockCode IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND NOT (Description IS NULL OR Description IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND Quantity IS NOT NULL AND NOT (InvoiceDate IS NULL OR InvoiceDate IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND NOT (UnitPrice IS NULL OR (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice))) AND NOT (CustomerID IS NULL OR (NOT ISFINITE(CustomerID) AND NOT ISINF(CustomerID))) AND NOT (Country IS NULL OR Country IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))
)
SELECT COUNT(*) AS rows, CAST(8 AS INTEGER) AS columns FROM clean
