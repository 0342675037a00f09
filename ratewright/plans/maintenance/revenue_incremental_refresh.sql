WITH merged AS $shipment_merge
SELECT * FROM (WITH shipment AS (SELECT * FROM merged) SELECT * FROM $shipment_revenue)
