SELECT tracking_id, carrier, seller_id, shipment_type, status, shipment_value, created_ts
FROM $billable_shipments
