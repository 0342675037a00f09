-- The revenue fact, with its amounts still decimal.
SELECT tracking_id, fa_flag, seller_id, zone_code,
    dispatch_date_key, dispatch_time_key, received_date_key, received_time_key,
    origin_date_key, origin_time_key,
    shipment_value, billable_weight_kg, sla_bucket, weight_bucket_label, value_band,
    first_mile_tier, source_pin_key, dest_pin_key, air_flag, reverse_type, zone_flag,
    sum(COLUMNS('revenue|risk_surcharge|return_processing_charges|replacement_discount')),
    coalesce(sum(forward_rto_priority_revenue), 0) AS freight
FROM $rated_lines
GROUP BY ALL
