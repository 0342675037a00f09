SELECT tracking_id, zone_code, sla_min,
    rto_revenue::DOUBLE AS rto_revenue,
    return_processing_charges::DOUBLE AS return_processing_charges,
    rvp_revenue::DOUBLE AS rvp_revenue,
    replacement_discount::DOUBLE AS replacement_discount
FROM $rated_lines
