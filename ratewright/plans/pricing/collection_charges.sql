SELECT tracking_id, zone_code, sla_min,
    cod_revenue::DOUBLE AS cod_revenue,
    pos_revenue::DOUBLE AS pos_revenue
FROM $rated_lines
