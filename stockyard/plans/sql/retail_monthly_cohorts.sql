-- Customers per month of first purchase, counted in each month in which they buy.
WITH m AS (
  SELECT DISTINCT CustomerID,
         CAST(DATE_TRUNC('month', STRPTIME(InvoiceDate, '%m/%d/%Y %H:%M')) AS DATE) AS month
  FROM retail_raw WHERE CustomerID IS NOT NULL
), c AS (
  SELECT CustomerID, month, MIN(month) OVER (PARTITION BY CustomerID) AS cohort_month FROM m
)
SELECT cohort_month,
       CAST((YEAR(month) - YEAR(cohort_month)) * 12 + MONTH(month) - MONTH(cohort_month) AS INTEGER) AS month_offset,
       COUNT(DISTINCT CustomerID) AS customers
FROM c GROUP BY 1, 2
