SELECT tracking_id, carrier, seller_id, seller_type, fa_flag, shipment_type, reverse_type, status,
    priority, payment_type, payment_mode, shipment_value, fin_zone, zone_flag, source_pin, dest_pin,
    created_ts, received_ts, dispatch_ts, delivered_ts, promise_ts, origin_ts
FROM (
    SELECT * FROM shipment ANTI JOIN shipment_change USING (tracking_id)
    UNION ALL BY NAME
    SELECT * FROM $latest_changes WHERE op <> 'delete'
)
