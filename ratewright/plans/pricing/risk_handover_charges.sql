SELECT tracking_id, zone_code, sla_min,
    risk_surcharge::DOUBLE AS risk_surcharge,
    handover_revenue_3pl::DOUBLE AS handover_revenue_3pl
FROM $rated_lines
