SELECT tracking_id, zone_code, sla_min,
    daily_volume,
    first_mile_revenue::DOUBLE AS first_mile_revenue,
    first_mile_tier
FROM $rated_lines
