WITH shipments AS $billable_shipments
SELECT tracking_id, source_pin_key, dest_pin_key, sla, service_zone
FROM $zoned_shipments
