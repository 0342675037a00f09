WITH shipments AS $billable_shipments
SELECT tracking_id, dispatch_date_key, dispatch_time_key, received_date_key, received_time_key,
    origin_date_key, origin_time_key, value_band
FROM $timed_shipments
