SELECT date_trunc('hour', change_ts) AS hour_start, op, status,
    count(*) FILTER (arrived_ts <= change_ts + INTERVAL 24 HOUR) AS timely_changes,
    count(*) FILTER (arrived_ts > change_ts + INTERVAL 24 HOUR) AS late_changes
FROM (SELECT DISTINCT * FROM shipment_change)
GROUP BY ALL
