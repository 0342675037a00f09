SELECT tracking_id, zone_code, sla_min,
    priority_shipment_revenue::DOUBLE AS priority_shipment_revenue,
    priority_shipment_incremental_revenue::DOUBLE AS priority_shipment_incremental_revenue
FROM $rated_lines
