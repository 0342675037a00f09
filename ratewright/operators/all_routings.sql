SELECT * FROM air_hops
UNION ALL
SELECT * EXCLUDE (routing_id, arrived_ts) FROM (SELECT DISTINCT * FROM air_hops_late)
