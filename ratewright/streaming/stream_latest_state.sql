SELECT tracking_id, * EXCLUDE (tracking_id, op, arrived_ts)
FROM $latest_changes
WHERE op <> 'delete'
