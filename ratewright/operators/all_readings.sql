SELECT * FROM weight_estimate
UNION ALL
SELECT * EXCLUDE (reading_id, arrived_ts) FROM (SELECT DISTINCT * FROM weight_estimate_late)
