SELECT tracking_id, (coalesce(air_hops.air_hops, 0) > 0)::INT AS air_flag
FROM air_hops
WHERE carrier = 'FSD'
