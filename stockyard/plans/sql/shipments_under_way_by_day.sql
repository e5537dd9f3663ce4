-- every day of every shipment, counted, then compared with the day before
WITH days AS (
    SELECT s.warehouse_id, s.shipment_date, unnest(range(0, t.shipping_time)) AS nth
    FROM shipments s JOIN transit_times t ON s.shipment_id = t.date_id
    WHERE s.warehouse_id IS NOT NULL AND s.shipment_date IS NOT NULL AND t.shipping_time >= 1
), counted AS (
    SELECT warehouse_id, shipment_date + CAST(nth AS INTEGER) AS day, count(*) AS n FROM days GROUP BY ALL
), candidates AS (
    SELECT warehouse_id, day FROM counted UNION SELECT warehouse_id, day + 1 FROM counted
)
SELECT c.warehouse_id, c.day, coalesce(today.n, 0) AS under_way
FROM candidates c
LEFT JOIN counted today ON today.warehouse_id = c.warehouse_id AND today.day = c.day
LEFT JOIN counted before ON before.warehouse_id = c.warehouse_id AND before.day = c.day - 1
WHERE coalesce(today.n, 0) <> coalesce(before.n, 0)
