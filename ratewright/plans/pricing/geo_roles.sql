WITH shipments AS $billable_shipments
SELECT tracking_id, shipment_type, source_pin_key, source_city,
    dest_pin_key, dest_city, dest_state, dest_zone
FROM $zoned_shipments
