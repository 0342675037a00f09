SELECT s.tracking_id, origin_ts, measured_ts IS NOT NULL AS matched, measured_ts,
    dead_weight_g, volumetric_weight_g
FROM $billable_shipments AS s
LEFT JOIN weight_estimate AS w
    ON w.tracking_id = s.tracking_id
    AND measured_ts BETWEEN origin_ts - INTERVAL 1 HOUR AND origin_ts + INTERVAL 48 HOUR
WHERE origin_ts IS NOT NULL
