-- Transit rows whose date_id is no shipment's id.
SELECT t.* FROM transit_times t
WHERE NOT EXISTS (SELECT 1 FROM shipments s WHERE s.shipment_id = t.date_id)
