SELECT tracking_id, zone_code, sla_min,
    delivery_revenue::DOUBLE AS delivery_revenue,
    forward_revenue::DOUBLE AS forward_revenue
FROM $rated_lines
