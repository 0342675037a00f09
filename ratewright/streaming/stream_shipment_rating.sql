SELECT tracking_id, seller_id, service_zone, zone_code, sla_min,
    forward_revenue::DOUBLE AS forward_revenue, rto_revenue::DOUBLE AS rto_revenue,
    priority_shipment_revenue::DOUBLE AS priority_shipment_revenue,
    cod_revenue::DOUBLE AS cod_revenue
FROM $rated_lines
