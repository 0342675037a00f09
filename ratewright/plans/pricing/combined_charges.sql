SELECT tracking_id, zone_code, sla_min,
    vas_revenue::DOUBLE AS vas_revenue,
    forward_rto_priority_revenue::DOUBLE AS forward_rto_priority_revenue
FROM $rated_lines
