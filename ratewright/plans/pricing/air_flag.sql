SELECT tracking_id, carrier, air_flag
FROM $billable_shipments
LEFT JOIN $air_flags USING (tracking_id)
