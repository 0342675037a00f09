SELECT grouping(zone_code, weight_bucket_label, value_band, sla_bucket)::INT AS rolled_up,
    zone_code, weight_bucket_label, value_band, sla_bucket,
    count(DISTINCT tracking_id) AS parcels,
    sum(freight)::DOUBLE AS freight,
    coalesce(sum(vas_revenue), 0)::DOUBLE AS vas,
    coalesce(sum(first_mile_revenue), 0)::DOUBLE AS first_mile
FROM $exact_fact
GROUP BY CUBE (zone_code, weight_bucket_label, value_band, sla_bucket)
HAVING count(*) > 0
