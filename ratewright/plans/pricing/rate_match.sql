SELECT tracking_id, service_zone, rate_month, bucket_min_g, sla, air_flag,
    zone_code, sla_min, sla_max, forward_rate
FROM $rated_lines
