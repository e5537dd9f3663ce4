-- Mean transit time per warehouse name over shipment/transit pairs of the same date,
-- rounded half away from zero to one decimal with exact integer arithmetic.
WITH pairs AS (
  SELECT w.warehouse_name,
         CAST(SUM(t.shipping_time) AS HUGEINT) AS s,
         CAST(COUNT(t.shipping_time) AS HUGEINT) AS n
  FROM warehouses w
  JOIN shipments sh ON w.warehouse_id = sh.warehouse_id
  JOIN transit_times t ON sh.shipment_date = t.shipment_date
  GROUP BY w.warehouse_name
)
SELECT warehouse_name,
       CASE WHEN n > 0 THEN
         CAST(SIGN(s) * ((20 * ABS(s) + n) // (2 * n)) AS DOUBLE) / 10.0
       END AS avg_shipping_time
FROM pairs
