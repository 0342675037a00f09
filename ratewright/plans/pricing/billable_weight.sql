SELECT tracking_id, estimated_weight_g, billable_weight_g, billable_weight_kg, bucket_min_g,
    weight_bucket_label
FROM $weighed_shipments
