WITH shipments AS $billable_shipments
SELECT tracking_id, start_ts, end_ts, sla, sla_bucket, rate_month
FROM $timed_shipments
