SELECT tracking_id, change_ts AS silent_since, status,
    lead(change_ts) OVER (PARTITION BY tracking_id ORDER BY change_ts) AS resumed_ts
FROM $one_change_per_moment
QUALIFY op <> 'delete'
    AND status IN ('in_transit', 'out_for_delivery', 'rto_in_transit')
    AND coalesce(resumed_ts, max(change_ts) OVER ()) > change_ts + INTERVAL 48 HOUR
