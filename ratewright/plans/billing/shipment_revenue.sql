SELECT tracking_id, fa_flag, seller_id, zone_code,
    dispatch_date_key, dispatch_time_key, received_date_key, received_time_key,
    origin_date_key, origin_time_key,
    shipment_value, billable_weight_kg, sla_bucket, weight_bucket_label,
    delivery_revenue::DOUBLE AS delivery_revenue,
    forward_revenue::DOUBLE AS forward_revenue,
    rto_revenue::DOUBLE AS rto_revenue,
    cod_revenue::DOUBLE AS cod_revenue,
    priority_shipment_revenue::DOUBLE AS priority_shipment_revenue,
    priority_shipment_incremental_revenue::DOUBLE AS priority_shipment_incremental_revenue,
    vas_revenue::DOUBLE AS vas_revenue,
    rvp_revenue::DOUBLE AS rvp_revenue,
    first_mile_revenue::DOUBLE AS first_mile_revenue,
    handover_revenue_3pl::DOUBLE AS handover_revenue_3pl,
    pos_revenue::DOUBLE AS pos_revenue,
    value_band,
    risk_surcharge::DOUBLE AS risk_surcharge,
    forward_rto_priority_revenue::DOUBLE AS forward_rto_priority_revenue,
    first_mile_tier, source_pin_key, dest_pin_key, air_flag, reverse_type, zone_flag,
    return_processing_charges::DOUBLE AS return_processing_charges,
    replacement_discount::DOUBLE AS replacement_discount
FROM $exact_fact
